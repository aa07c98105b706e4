"""Stream incoming files into the warehouse with exactly-once semantics.

Postings can arrive arbitrarily late, so a watermark could never evict state. Per-account results are therefore merged
into warehouse tables instead of Spark's state store, and each batch rewrites only the files that contain its keys.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.schema import Table
from ledgerspark.sources.warehouse import Progress, Warehouse
from ledgerspark.storage import Storage


@dataclass(frozen=True)
class StreamSource:
    """Parquet source location and batching options. Without an `interval`, the stream stops once it catches up."""

    location: str
    files_per_batch: int | None = None
    interval: str | None = None

    @property
    def trigger(self) -> dict[str, object]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the table's declared schema."""
        storage = Storage(spark, self.location)
        location = storage.absolute(self.location)
        if storage.is_file(location):
            # The file source only accepts a single file as a glob pattern.
            parent_dir, file_name = posixpath.split(location)
            location = f"{parent_dir}/{{{file_name}}}"
        reader = spark.readStream.schema(table.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(location)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark may replay the last one on restart, so each table tracks its last committed batch ID.

    Batch IDs restart at 0 with a new checkpoint, so the table also records the checkpoint ID.
    """

    rows: DataFrame
    stream_name: str
    checkpoint_id: str
    number: int

    @property
    def progress(self) -> Progress:
        return {
            self.stream_name: self.number,
            f"{self.stream_name}.checkpoint": self.checkpoint_id,
        }

    def is_new_to(self, warehouse: Warehouse, table: Table) -> bool:
        progress = warehouse.progress(table)
        last_batch_id = progress.get(self.stream_name, -1)
        last_checkpoint_id = progress.get(f"{self.stream_name}.checkpoint")
        if self.number < last_batch_id or last_checkpoint_id not in (
            None,
            self.checkpoint_id,
        ):
            raise RuntimeError(
                f"{table.name} already holds batch {last_batch_id}, so the stream has lost its checkpoint"
            )
        return self.number > last_batch_id


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    source: StreamSource,
    process_batch: Callable[[MicroBatch], int],
) -> StreamingQuery:
    """Start or resume a stream, logging each batch as a run. `process_batch` writes a batch and returns the row count.

    The checkpoint is stored in the warehouse because its batch IDs are only meaningful together with those tables.
    """
    checkpoint_dir = f"{warehouse.root}/streams/{name}"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.log.run(f"STREAM {name.upper()}", batch=batch_id) as run:
            metadata = json.loads(
                Storage(warehouse.spark, checkpoint_dir).first_line(
                    f"{checkpoint_dir}/metadata"
                )
            )
            run.rows_loaded = process_batch(
                MicroBatch(batch_df, name, metadata["id"], batch_id)
            )

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**source.trigger)
        .start()
    )

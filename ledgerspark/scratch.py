"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A unique temporary directory, deleted at the end of its `with` block or otherwise on application exit."""

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        parent = parent or get_checkpoint_dir(spark)
        self._storage = Storage(spark, parent)
        self.folder = self._storage.absolute(f"{parent}/ledgerspark-{uuid4().hex}")
        self._own_path = self._storage.path(self.folder)
        self._storage.make_folder(self.folder)
        self._storage.fs.deleteOnExit(self._own_path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._storage.fs.delete(self._own_path, True)
        self._storage.fs.cancelDeleteOnExit(self._own_path)

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `df` to Parquet and read it back to truncate its lineage and give Spark accurate size statistics."""
        path = f"{self.folder}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Save `df` to scratch storage until the application exits. Use for results returned to the caller."""
    return ScratchDir(df.sparkSession).save(df)

"""Run pipeline stages with checkpoints, so that an interrupted run loses at most the stage in progress.

Each stage attempt writes to its own directory. A one-line checkpoint file records that directory only after the write
completes, so partial output is never read and retries need no cleanup.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.storage import Storage

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class StageCheckpoint:
    """Record of a completed `stage`: its input Parquet path (`source`), output `location` and row count (`rows`)."""

    stage: str
    source: str
    location: str
    rows: int


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> list[StageCheckpoint]:
    """Run the stages not yet checkpointed in `work_dir` on the documents in `data_dir`, and return all checkpoints.

    Each stage's output is retained in `work_dir`. Raises ValueError if `work_dir` was created for a different
    `data_dir` or different stages. Changes to input files or settings are not detected and need a new `work_dir`.
    """
    storage = Storage(spark, work_dir)
    checkpoints = []
    source = Storage(spark, data_dir).absolute(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(stages, 1):
        checkpoint_path = f"{work_dir}/stage-{number}.json"
        if not storage.exists(checkpoint_path):
            output_path = storage.absolute(f"{work_dir}/{name}-{uuid4().hex}")
            stage(spark, spark.read.parquet(source), data_dir).write.parquet(
                output_path
            )
            row_count = spark.read.parquet(output_path).count()
            storage.write_line(
                checkpoint_path,
                json.dumps(
                    asdict(StageCheckpoint(name, source, output_path, row_count))
                ),
            )
        checkpoint = StageCheckpoint(**json.loads(storage.first_line(checkpoint_path)))
        if (checkpoint.stage, checkpoint.source) != (name, source):
            raise ValueError(
                f"{work_dir} belongs to a run whose stage {number} is {checkpoint.stage} on {checkpoint.source}"
            )
        checkpoints.append(checkpoint)
        source = checkpoint.location
    return checkpoints

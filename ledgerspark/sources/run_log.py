"""ETL run log recording each job's start time, end time, status and row count."""

from __future__ import annotations

import json
import logging
import re
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from ledgerspark.operators.dedup import keep_last
from ledgerspark.storage import Storage

STARTED = "STARTED"
SUCCESS = "SUCCESS"
ERROR = "ERROR"
SKIPPED = "SKIPPED"

ENTRY_SCHEMA = """
    log_id bigint, process_name string, start_time timestamp_ntz, end_time timestamp_ntz,
    status string, rows_loaded bigint, error_message string, details map<string, string>
"""

logger = logging.getLogger(__name__)


@dataclass
class Run:
    """A single process run. The job sets `rows_loaded` and records any additional metadata in `details`."""

    log_id: int
    process_name: str
    start_time: str
    end_time: str | None = None
    status: str = STARTED
    rows_loaded: int = 0
    error_message: str | None = None
    details: dict[str, object] = field(default_factory=dict)


class RunLog:
    """Append-only log with one directory per process and JSON entries for each run's start and final status.

    Entries are written without a Spark job, so failures are recorded even when no executors are available.
    """

    _id_lock = threading.Lock()
    _last_id = 0

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._storage = Storage(spark, folder)
        self._storage.make_folder(folder)

    @contextmanager
    def run(self, process_name: str, **details: object) -> Iterator[Run]:
        """Log the enclosed block as a run. Exceptions are logged and re-raised; an interrupted run stays 'STARTED'.

        To record a failure and continue, set the run's `error_message` instead of raising.
        """
        run = Run(self._next_id(), process_name, _utc_now_iso(), details=details)
        self._store(run)
        try:
            yield run
        except Exception as error:
            run.rows_loaded, run.error_message = 0, str(error) or type(error).__name__
            self._finish(run, ERROR)
            raise
        self._finish(run, ERROR if run.error_message else SUCCESS)

    def skip(self, process_name: str, **details: object) -> None:
        """Record that a step was intentionally skipped."""
        self._finish(
            Run(self._next_id(), process_name, _utc_now_iso(), details=details), SKIPPED
        )

    def runs(self, *process_names: str) -> DataFrame:
        """Return the latest state of each run for the given processes, or for all processes by default."""
        log_dirs = [self._folder_of(name) for name in process_names] or [self._folder]
        reader = self._spark.read.schema(ENTRY_SCHEMA).options(
            mode="FAILFAST", recursiveFileLookup=True
        )
        entries_df = reader.json(
            [log_dir for log_dir in log_dirs if self._storage.exists(log_dir)]
        )
        return keep_last(
            entries_df, ["process_name", "log_id"], col("status") != STARTED
        )

    def history(self, process_name: str) -> DataFrame:
        """Return a process's runs, newest first, with a 1-based `recency` rank."""
        recency_window = Window.partitionBy("process_name").orderBy(desc("log_id"))
        runs_df = self.runs(process_name)
        return runs_df.select(
            row_number().over(recency_window).alias("recency"), "*"
        ).orderBy("recency")

    def _finish(self, run: Run, status: str) -> None:
        run.status, run.end_time = status, max(run.start_time, _utc_now_iso())
        self._store(run)
        details = ", ".join(f"{name}={value}" for name, value in run.details.items())
        logger.info(
            "%s (%s) %s: %s",
            run.process_name,
            details,
            status,
            run.error_message or f"{run.rows_loaded} rows",
        )

    def _store(self, run: Run) -> None:
        entry = asdict(run) | {
            "details": {name: str(value) for name, value in run.details.items()}
        }
        path = f"{self._folder_of(run.process_name)}/{run.log_id}-{run.status.lower()}.json"
        self._storage.write_line(path, json.dumps(entry))

    def _folder_of(self, process_name: str) -> str:
        return f"{self._folder}/{re.sub('[^a-z0-9_]+', '-', process_name.lower())}"

    @classmethod
    def _next_id(cls) -> int:
        """Return the next run ID. IDs are timestamp-based, so they also increase across applications."""
        with cls._id_lock:
            cls._last_id = max(cls._last_id + 1, time.time_ns() // 1000)
            return cls._last_id


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")

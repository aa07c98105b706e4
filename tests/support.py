"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id

from ledgerspark.queries.sql import read_sql
from ledgerspark.schema import MONEY, RATE, Table
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.data_folder import get_table_location
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.storage import Storage
from ledgerspark.tables import FEED_RECORDS, SOURCE_TABLES

INPUT_TABLES = (*SOURCE_TABLES, FEED_RECORDS)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(23, 8),
    RATE: pa.decimal128(14, 8),
}
STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
    RATE: Decimal,
}

Rows = Iterable[Sequence | Mapping]


def to_arrow(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Dates and amounts may be strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    columns = {}
    for field in table.fields:
        values = [row.get(field.name) for row in records]
        if field.type in STRING_PARSERS:
            values = [
                None if value is None else STRING_PARSERS[field.type](str(value))
                for value in values
            ]
        columns[field.name] = pa.array(values, ARROW_TYPES[field.type])
    return pa.table(columns)


def create_dataframe(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.ddl)


def write_parquet(path: Path, table: Table, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), path)


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_parquet(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, ignoring row order."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order but counting duplicates. Expected dates may be strings."""

    def stringify_dates(rows: Counter) -> Counter:
        return to_multiset(
            [str(value) if isinstance(value, date) else value for value in row]
            for row in rows.elements()
        )

    actual_counts = stringify_dates(to_multiset(actual))
    expected_counts = stringify_dates(to_multiset(expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def run_sql(data_dir: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the Parquet files in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_after(commits: int) -> Iterator[None]:
    """Allow `commits` writes of table versions or log entries, then fail all further ones, including error logging."""
    write_line = Storage.write_line
    remaining_commits = iter(range(commits))

    def write_line_or_crash(storage: Storage, *args: str) -> None:
        if next(remaining_commits, None) is None:
            raise SimulatedCrash("stopped on purpose")
        write_line(storage, *args)

    with patch.object(Storage, "write_line", write_line_or_crash):
        yield


def run_with_crashes(job: Callable[[], object]) -> int:
    """Rerun a job until it completes, crashing it after one commit, then two, and so on. Return the crash count."""
    for crash_count in count():
        try:
            with stopping_after(crash_count + 1):
                job()
            return crash_count
        except (SimulatedCrash, StreamingQueryException) as error:
            assert "stopped on purpose" in str(error)


@contextmanager
def lost_shuffle_output(result: DataFrame) -> Iterator[list[Row]]:
    """Collect `result`, then unregister one map task's output from each of its shuffles.

    The `with` block must collect `result` again, which mixes existing and recomputed shuffle output.
    """
    context = result.sparkSession.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    shuffle_server_id = context.env().blockManager().shuffleServerId()
    first_shuffle_id = context.newShuffleId()
    rows = result.collect()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, context.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    remaining_outputs = tracker.getNumAvailableOutputs(shuffle_ids[-1])
    yield rows
    assert tracker.getNumAvailableOutputs(shuffle_ids[-1]) == remaining_outputs + 1


def register_tables(
    warehouse: Warehouse, data_dir: str | Path, tables: Iterable[Table] = SOURCE_TABLES
) -> None:
    for table in tables:
        warehouse.create(table, adopt=get_table_location(str(data_dir), table))


def assert_matches_duckdb(
    result: DataFrame, data_dir: str | Path, statement_name: str
) -> None:
    """Assert that `result` matches the output of the library's named DuckDB statement."""
    columns, rows = run_sql(data_dir, read_sql(statement_name))
    assert result.columns == columns
    assert_rows_equal(result, rows)


def max_partition_size(df: DataFrame) -> int:
    rows = df.select(spark_partition_id().alias("partition"), "*").collect()
    return max(Counter(row.partition for row in rows).values())


@contextmanager
def saved_plans() -> Iterator[list[str]]:
    """Capture the query plan of every intermediate result saved inside the `with` block."""
    save, plans = ScratchDir.save, []

    def capture_plan_and_save(
        scratch: ScratchDir, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        with redirect_stdout(StringIO()) as plan:
            df.explain("formatted")
        plans.append(plan.getvalue())
        return save(scratch, df, partition_by)

    with patch.object(ScratchDir, "save", capture_plan_and_save):
        yield plans

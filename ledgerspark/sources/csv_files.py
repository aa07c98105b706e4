"""Read and write reports as single CSV files for manual review and editing."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, monotonically_increasing_id
from pyspark.sql.types import DecimalType, StructField

from ledgerspark.operators.conform import lowercase_column_names, require_columns
from ledgerspark.operators.sequence import ascending
from ledgerspark.schema import Table
from ledgerspark.scratch import ScratchDir
from ledgerspark.storage import Storage

CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report_file(report_df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a single sorted CSV file with a header, replacing any existing file only after the write completes.

    The data is written from a single partition, so use this for aggregated reports rather than detail rows.
    """
    storage = Storage(report_df.sparkSession, path)
    path = storage.absolute(path)
    if storage.exists(path) and not storage.is_file(path):
        raise IsADirectoryError(f"{path} is a folder")
    output_df = (
        report_df.repartition(1)
        .sortWithinPartitions(*ascending(order))
        .select(*map(_format_for_csv, report_df.schema))
    )
    with ScratchDir(report_df.sparkSession, parent=posixpath.dirname(path)) as scratch:
        staging_dir = f"{scratch.folder}/report"
        output_df.write.csv(staging_dir, emptyValue="", **CSV_OPTIONS)
        (part_file,) = storage.names(staging_dir)
        # Delete the checksum: a local file system would move it with the part file and fail verification after an edit.
        storage.fs.delete(storage.path(f"{staging_dir}/.{part_file}.crc"), False)
        storage.move_file(f"{staging_dir}/{part_file}", path)


def read_report_file(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV report, cast it to the table's schema and prepend a 1-based `line_no` column."""
    # Spark never splits a file in multiLine mode, so the generated row IDs are consecutive.
    raw_df = lowercase_column_names(
        spark.read.csv(path, multiLine=True, mode="FAILFAST", **CSV_OPTIONS)
    )
    require_columns(raw_df, table.columns)
    return raw_df.select(
        (monotonically_increasing_id() + 1).alias("line_no"),
        *(col(field.name).cast(field.type) for field in table.fields),
    )


def _format_for_csv(field: StructField) -> Column:
    if isinstance(field.dataType, DecimalType):
        number_format = f"{0:.{field.dataType.scale}f}"
        return call_function(
            "format_number", col(field.name), lit(number_format)
        ).alias(field.name)
    return col(field.name)

"""Read numbered CSV deliveries as raw records with the `tables.FEED_RECORDS` schema."""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerspark.operators.conform import empty_table
from ledgerspark.operators.merge import union_all
from ledgerspark.sources.csv_records import read_records
from ledgerspark.sources.feeds import Feed
from ledgerspark.storage import Storage
from ledgerspark.tables import FEED_RECORDS


class Deliveries(Protocol):
    def numbers(self, feed: Feed | None = None) -> list[int]:
        """Return the numbers of deliveries that contain any file, or a file for `feed` if given, oldest first."""

    def records(
        self, feed: Feed, delivery_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Return a feed's records from the given deliveries, or from all deliveries by default."""


def open_deliveries(spark: SparkSession, location: str) -> Deliveries:
    """Open a directory of numbered deliveries or a Parquet landing table of their records."""
    storage = Storage(spark, location)
    if not storage.exists(location):
        raise FileNotFoundError(f"there are no deliveries at {location}")
    entries = storage.names(location)
    if not entries or any(name.isdecimal() for name in entries):
        return DeliveryFolder(spark, location)
    if any(name.endswith(".csv") for name in entries):
        raise ValueError(
            f"the files in {location} must lie in a folder named by their delivery's number"
        )
    return LandedRecords(spark.read.schema(FEED_RECORDS.ddl).parquet(location))


class LandedRecords:
    """Deliveries backed by a landing table with one row per record."""

    def __init__(self, table: DataFrame) -> None:
        self._table = table

    def numbers(self, feed: Feed | None = None) -> list[int]:
        records_df = self.records(feed) if feed else self._table
        return sorted(
            number
            for (number,) in records_df.select("delivery_no").distinct().collect()
        )

    def records(
        self, feed: Feed, delivery_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        records_df = self._table.filter(col("feed") == feed.name)
        return (
            records_df
            if delivery_numbers is None
            else records_df.filter(col("delivery_no").isin(list(delivery_numbers)))
        )


class DeliveryFolder:
    """Deliveries stored in `<location>/<delivery number>/` under each feed's file name and opened on demand."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._storage = Storage(spark, location)
        self._folders = {
            int(name): f"{location}/{name}"
            for name in self._storage.names(location)
            if name.isdecimal()
        }

    def numbers(self, feed: Feed | None = None) -> list[int]:
        if feed:
            return sorted(
                number for number in self._folders if self._file(number, feed)
            )
        return sorted(
            number
            for number, folder in self._folders.items()
            if self._storage.names(folder)
        )

    def records(
        self, feed: Feed, delivery_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        paths = {
            number: self._file(number, feed)
            for number in self._folders
            if delivery_numbers is None or number in delivery_numbers
        }
        dfs = [
            read_delivered_file(self._spark, path, feed, number)
            for number, path in paths.items()
            if path
        ]
        return union_all(dfs) if dfs else empty_table(self._spark, FEED_RECORDS)

    def _file(self, delivery_no: int, feed: Feed) -> str | None:
        candidate_paths = (
            f"{self._folders[delivery_no]}/{name}" for name in feed.file_names
        )
        return next(filter(self._storage.exists, candidate_paths), None)


def read_delivered_file(
    spark: SparkSession, path: str, feed: Feed, delivery_no: int
) -> DataFrame:
    """Read a CSV file with a header, splitting it across tasks according to its size.

    The header is kept as a null record to distinguish a header-only file from a missing file.
    """
    header = (
        Storage(spark, path)
        .first_line(path)
        .removeprefix(codecs.BOM_UTF8)
        .decode(feed.encoding, "replace")
    )
    return read_records(spark, path, feed.separator).select(
        "line_id",
        lit(feed.name).alias("feed"),
        lit(delivery_no).alias("delivery_no"),
        lit(header).alias("header_line"),
        when(col("line_id") > 1, col("raw_record")).alias("raw_record"),
    )

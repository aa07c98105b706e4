"""Parquet tables with atomic commits, so a failed or interrupted write cannot corrupt them.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and loses data if the job reads from the
table it writes to. Instead, every write goes to a new folder and is then committed with a small JSON manifest listing
the table's folders. Readers see the previous version until that manifest exists. Each table supports only one writer
at a time.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, substring_index

from ledgerspark.functions.dates import is_in_dates
from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.operators.conform import align_to_schema, empty_table
from ledgerspark.operators.merge import INSERTED, semi_join, upsert
from ledgerspark.schema import Field, Table
from ledgerspark.sources.run_log import RunLog
from ledgerspark.storage import Storage

LOG_FOLDER = "logs/etl_log"
MAX_APPENDS = 100

Progress = Mapping[str, int | str]


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    return Storage(spark, folder).exists(f"{folder}/{LOG_FOLDER}")


@dataclass(frozen=True)
class TableManifest:
    """Metadata for one table version. Rows at the external `adopted` path are excluded for `replaced_days`.

    When a folder is partially rewritten, `folders` lists its remaining files instead of the folder itself.
    """

    version: int = 0
    adopted: str | None = None
    folders: list[str] = field(default_factory=list)
    replaced_days: list[str] = field(default_factory=list)
    progress: dict[str, int | str] = field(default_factory=dict)


class Warehouse:
    """Manages the tables and the run log under one root folder.

    Write methods return the number of rows written. Their `progress` counters are committed atomically with the
    data, so a streaming job can detect a batch that it has already applied.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.absolute(root)
        self.log = RunLog(spark, f"{self.root}/{LOG_FOLDER}")

    def exists(self, table: Table) -> bool:
        return self._contents(table).version > 0

    def create(self, table: Table, adopt: str | None = None) -> None:
        """Create the table if missing. `adopt` registers existing Parquet data without copying or modifying it."""
        if not self.exists(table):
            self._publish(
                table,
                TableManifest(
                    adopted=adopt and Storage(self.spark, adopt).absolute(adopt)
                ),
            )

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to `days`. Later writes don't affect the result."""
        manifest = self._contents(table)
        if manifest.version == 0:
            raise FileNotFoundError(f"there is no table {table.name} in {self.root}")
        partitions = None if days is None else _to_partition_values(days)
        df = self._scan(
            table,
            [
                folder
                for folder in manifest.folders
                if partitions is None or _parse_partition_value(folder) in partitions
            ],
        )
        if not manifest.adopted:
            return df
        external_df = self.spark.read.schema(table.ddl).parquet(manifest.adopted)
        replaced_days = {date.fromisoformat(day) for day in manifest.replaced_days}
        if days is not None:
            external_df = external_df.filter(
                is_in_dates(table.day_column, set(days) - replaced_days)
            )
        elif replaced_days:
            external_df = external_df.filter(
                ~is_in_dates(table.day_column, replaced_days)
            )
        return df.unionByName(external_df)

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register the current table snapshots and the run log as temporary views for `spark.sql`."""
        for table in filter(self.exists, tables):
            self.read(table).createOrReplaceTempView(table.name)
        self.log.runs().createOrReplaceTempView("etl_log")

    def filled_days(self, table: Table) -> set[date]:
        """Return the partition dates written by `replace_days`, including those with no rows."""
        return {date.fromisoformat(day) for day in self._contents(table).replaced_days}

    def unfilled_days(self, table: Table, days: Collection[date]) -> list[date]:
        """Return the dates in `days` that were never written. Adopted external data is assumed to be complete."""
        manifest = self._contents(table)
        missing = _to_partition_values(days).difference(
            manifest.replaced_days, map(_parse_partition_value, manifest.folders)
        )
        return [] if manifest.adopted else sorted(map(date.fromisoformat, missing))

    def require_days(self, table: Table, days: Collection[date]) -> None:
        if missing := self.unfilled_days(table, days):
            raise ValueError(
                f"{table.name} has not been filled for {', '.join(map(str, missing))}"
            )

    def progress(self, table: Table) -> Progress:
        return self._contents(table).progress

    def append(
        self, table: Table, df: DataFrame, progress: Progress | None = None
    ) -> int:
        """Append rows, then compact any partition or unpartitioned table with more than `MAX_APPENDS` folders."""
        manifest = self._contents(table)
        new_folders, row_count = self._write(table, df)
        folders = manifest.folders + new_folders if row_count else manifest.folders
        self._publish(table, replace(manifest, folders=folders), progress)
        self._compact(table, folders)
        return row_count

    def replace(
        self,
        table: Table,
        df: DataFrame,
        progress: Progress | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Overwrite the table. `verify` validates the new rows before the commit and can raise to abort it."""
        manifest = self._contents(table)
        new_folders, row_count = self._write(table, df)
        if verify:
            verify(self._scan(table, new_folders))
        self._publish(
            table,
            replace(manifest, adopted=None, folders=new_folders, replaced_days=[]),
            progress,
        )
        return row_count

    def replace_days(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[date],
        progress: Progress | None = None,
    ) -> int:
        """Overwrite only the partitions for `days`, clearing any that have no rows in `df`."""
        manifest = self._contents(table)
        partitions = _to_partition_values(days)
        new_folders, row_count = self._write(table, df)
        unexpected_partitions = sorted(
            {_parse_partition_value(folder) for folder in new_folders} - partitions
        )
        if unexpected_partitions:
            raise ValueError(
                f"rows for {table.name} lie outside the days to replace: {', '.join(unexpected_partitions)}"
            )
        retained_entries = [
            folder
            for folder in manifest.folders
            if _parse_partition_value(folder) not in partitions
        ]
        replaced_days = sorted(partitions.union(manifest.replaced_days))
        self._publish(
            table,
            replace(
                manifest,
                folders=retained_entries + new_folders,
                replaced_days=replaced_days,
            ),
            progress,
        )
        return row_count

    def upsert(
        self,
        table: Table,
        updates_df: DataFrame,
        days: Collection[date] | None = None,
        is_small: bool = False,
    ) -> int:
        """Upsert rows on the table's key and return the number of rows inserted.

        For a partitioned table, only the partitions in `updates_df` are rewritten. Pass `days` to skip collecting them.
        """
        self.create(table)
        if table.day_column not in table.key:
            return self.replace(
                table, upsert(self.read(table), updates_df, table.key, is_small)
            )
        days = (
            collect_distinct_dates(updates_df, table.day_column)
            if days is None
            else days
        )
        return self.replace_days(
            table, upsert(self.read(table, days), updates_df, table.key, is_small), days
        )

    def rewrite_matching(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[date] | None = None,
        progress: Progress | None = None,
    ) -> int:
        """Rewrite only the files containing a key from `keys_df`, optionally limited to the partitions for `days`.

        `transform` receives all rows in those files and returns their replacements, which may include new rows.
        """
        manifest = self._contents(table)
        partitions = None if days is None else _to_partition_values(days)
        if manifest.adopted and partitions is None:
            return self.replace(table, transform(self.read(table)), progress)
        if manifest.adopted and not partitions.issubset(manifest.replaced_days):
            return self.replace_days(
                table, transform(self.read(table, days)), days, progress
            )

        candidate_entries = [
            entry
            for entry in manifest.folders
            if partitions is None or _parse_partition_value(entry) in partitions
        ]
        matched_files = (
            self._files_with(table, candidate_entries, keys_df)
            if candidate_entries
            else set()
        )
        new_folders, row_count = self._write(
            table, transform(self._scan(table, sorted(matched_files)))
        )
        affected_folders = set(map(_folder_of, matched_files))
        retained_entries = [
            file
            for entry in manifest.folders
            for file in (
                self._files_in(table, entry) if entry in affected_folders else [entry]
            )
            if file not in matched_files
        ]
        folders = retained_entries + new_folders if row_count else retained_entries
        replaced_days = sorted({*manifest.replaced_days, *(partitions or ())})
        self._publish(
            table,
            replace(manifest, folders=folders, replaced_days=replaced_days),
            progress,
        )
        self._compact(table, folders)
        return row_count

    def unused_folders(self, table: Table) -> list[str]:
        """List paths orphaned by superseded or failed writes. Readers may still use them, so cleanup is manual."""
        active_entries = set(self._contents(table).folders)
        table_path = self._home(table)
        partial_folders = set(map(_folder_of, active_entries)) - active_entries
        all_folders = (
            folder
            for write_folder in self._storage.names(table_path)
            for folder in self._folders_of(table, write_folder)
        )
        entry_groups = (
            self._files_in(table, folder) if folder in partial_folders else [folder]
            for folder in all_folders
        )
        return [
            f"{table_path}/{entry}"
            for entries in entry_groups
            for entry in entries
            if entry not in active_entries
        ]

    def _files_with(
        self, table: Table, entries: list[str], keys_df: DataFrame
    ) -> set[str]:
        file_col = substring_index(
            "_metadata.file_path", "/", -3 if table.day_column else -2
        ).alias("_file")
        key_files_df = self._scan(table, entries).select(*keys_df.columns, file_col)
        if not table.key:
            # Without a unique key, one value may repeat throughout many files, so deduplicate before the join.
            key_files_df = key_files_df.distinct()
        return {
            file
            for (file,) in semi_join(key_files_df, keys_df)
            .select("_file")
            .distinct()
            .collect()
        }

    def _files_in(self, table: Table, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._storage.names(f"{self._home(table)}/{folder}")
        ]

    def _compact(self, table: Table, entries: list[str]) -> None:
        folders = set(map(_folder_of, entries))
        if table.day_column:
            folders_per_day = Counter(map(_parse_partition_value, folders))
            if days_to_compact := [
                date.fromisoformat(day)
                for day, folder_count in folders_per_day.items()
                if folder_count > MAX_APPENDS
            ]:
                self.replace_days(
                    table, self.read(table, days_to_compact), days_to_compact
                )
        elif len(folders) > MAX_APPENDS:
            self.replace(table, self.read(table))

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _version_file(self, table: Table, version: int) -> str:
        return f"{self._home(table)}/_versions/{version:012d}.json"

    def _contents(self, table: Table) -> TableManifest:
        def is_version_missing(version: int) -> bool:
            return not self._storage.exists(self._version_file(table, version))

        # Streaming creates too many versions to list. They are consecutive, so find the latest by exponential search.
        upper_bound = next(
            2**exponent for exponent in count() if is_version_missing(2**exponent)
        )
        latest_version = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=is_version_missing,
            )
            - 1
        )
        if latest_version == 0:
            return TableManifest()
        return TableManifest(
            **json.loads(
                self._storage.first_line(self._version_file(table, latest_version))
            )
        )

    def _publish(
        self, table: Table, manifest: TableManifest, progress: Progress | None = None
    ) -> None:
        new_manifest = replace(
            manifest,
            version=manifest.version + 1,
            progress={**manifest.progress, **(progress or {})},
        )
        self._storage.write_line(
            self._version_file(table, new_manifest.version),
            json.dumps(asdict(new_manifest)),
        )

    def _write(self, table: Table, df: DataFrame) -> tuple[list[str], int]:
        """Write `df` to a new folder. If an upsert has set the `INSERTED` flag, only inserted rows are counted."""
        df = align_to_schema(
            df, replace(table, fields=(*table.fields, Field(INSERTED, "boolean")))
        )
        if table.day_column:
            # Rebalance to write a small partition as one file and split a skewed partition across tasks.
            df = df.hint("rebalance", table.day_column)
        write_folder = f"write=w{uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(
            observation, expr(f"count_if({INSERTED} is not false) as rows")
        ).drop(INSERTED)
        observed_df.write.parquet(
            f"{self._home(table)}/{write_folder}", partitionBy=table.day_column
        )
        return self._folders_of(table, write_folder), observation.get["rows"]

    def _folders_of(self, table: Table, write_folder: str) -> list[str]:
        if not table.day_column:
            return [write_folder]
        return [
            f"{write_folder}/{partition_folder}"
            for partition_folder in self._storage.names(
                f"{self._home(table)}/{write_folder}"
            )
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        table_path = self._home(table)
        reader = self.spark.read.schema(table.ddl).option("basePath", table_path)
        return reader.parquet(
            *(f"{table_path}/{folder}" for folder in folders)
        ).selectExpr(*table.columns)


def _to_partition_values(days: Collection[date]) -> set[str]:
    return {day.isoformat() for day in days}


def _folder_of(entry: str) -> str:
    return posixpath.dirname(entry) if entry.endswith(".parquet") else entry


def _parse_partition_value(entry: str) -> str:
    return _folder_of(entry).rpartition("=")[2]

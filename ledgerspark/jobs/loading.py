"""Load delivered files into the warehouse.

A step loads one feed of one delivery. Completed steps are recorded in the run log, so a rerun only processes pending
steps. If a run stops between a table write and its log entry, that file is reloaded, which is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from ledgerspark.operators.checks import require_primary_key
from ledgerspark.operators.merge import SUPPLIED, union_all
from ledgerspark.plans.records import (
    get_bad_records,
    deduplicate,
    summarize_files,
    is_valid_record,
    skip_deduplication,
    parse_records,
)
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.deliveries import Deliveries, read_delivered_file
from ledgerspark.sources.feeds import Feed, LoadMode
from ledgerspark.sources.run_log import ERROR, SKIPPED, SUCCESS, Run
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import QUARANTINE

# Validating deliveries in batches saves scans; the limit bounds scratch space and query plan size for a backlog.
DELIVERIES_PER_PASS = 10
# Up to this combined row count (table plus file), the overhead of distributing an upsert outweighs the benefit.
SMALL_UPSERT_ROWS = 100_000

StepListener = Callable[[int, Feed], None]


class FileRejectedError(ValueError):
    """Raised when a file contains a bad record or has no header."""


@dataclass(frozen=True)
class StagedFeed:
    """A feed's files, parsed and deduplicated once, with a summary per delivery number.

    Keyless feeds have the largest files and are loaded directly into their table, so they are only validated here.
    This avoids shuffling or writing them before they are accepted.
    """

    feed: Feed
    records: DataFrame
    files: dict[int, Row]

    @classmethod
    def prepare(cls, records: DataFrame, feed: Feed, scratch: ScratchDir) -> StagedFeed:
        parsed = parse_records(records, feed)
        if feed.is_keyless:
            staged = skip_deduplication(parsed, feed)
        else:
            staged = scratch.save(deduplicate(parsed, feed), partition_by="delivery_no")
        return cls(
            feed,
            staged,
            {
                summary.delivery_no: summary
                for summary in summarize_files(staged, feed).collect()
            },
        )

    def refusal(self, delivery_no: int) -> str | None:
        return (
            self.files[delivery_no].refusal
            if delivery_no in self.files
            else "it is missing"
        )

    def accepted(self) -> list[int]:
        return sorted(
            delivery_no for delivery_no in self.files if not self.refusal(delivery_no)
        )

    def good_records(self, *deliveries: int) -> DataFrame:
        return self.records.filter(
            col("delivery_no").isin(list(deliveries)) & is_valid_record()
        )


def load_deliveries(
    warehouse: Warehouse,
    deliveries: Deliveries,
    feeds: Sequence[Feed],
    on_start: StepListener | None = None,
) -> list[int]:
    """Load each pending delivery's feeds in order, oldest delivery first, and return the failed delivery numbers.

    A rejected file aborts its delivery: earlier loads are not rolled back, remaining feeds are skipped and loading
    continues with the next delivery. Rejected files are not retried, so corrections must arrive in a new delivery.
    Any other error aborts the whole run, so that files are still applied in order when a rerun retries the failed
    one. `on_start` is called for each step after its start is logged.
    """
    return _LoadRunner(warehouse, feeds, on_start).run(deliveries, deliveries.numbers())


def load_feed(warehouse: Warehouse, deliveries: Deliveries, feed: Feed) -> list[int]:
    """Load one feed's new files, oldest first, and return the delivery numbers of rejected files."""
    return _LoadRunner(warehouse, [feed]).run(deliveries, deliveries.numbers(feed))


def load_file(warehouse: Warehouse, feed: Feed, file: str) -> None:
    """Load a standalone CSV file, such as an edited report. Raise `FileRejectedError` if it is rejected."""
    table, placeholder_delivery_no = feed.table, 0
    with warehouse.log.run(
        table.process_name, feed=feed.name, file=file
    ) as run, ScratchDir(warehouse.spark) as scratch:
        _prepare_table(warehouse, feed)
        staged = StagedFeed.prepare(
            read_delivered_file(warehouse.spark, file, feed, placeholder_delivery_no),
            feed,
            scratch,
        )
        if rejection_reason := staged.refusal(placeholder_delivery_no):
            raise FileRejectedError(f"{file} is refused: {rejection_reason}")
        _load_staged_file(
            warehouse,
            staged,
            placeholder_delivery_no,
            run,
            warehouse.read(table).count(),
        )


def load_files(
    warehouse: Warehouse, folder: str, file_names: Mapping[Feed, str]
) -> None:
    """Load one named file per feed from a folder, in order. A rejection raises without rolling back earlier loads."""
    for feed, name in file_names.items():
        load_file(warehouse, feed, f"{folder}/{name}")


def get_completed_steps(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per completed step in the run log, with its status, rows loaded and resulting table row count."""
    steps = warehouse.log.runs(*(feed.table.process_name for feed in feeds)).selectExpr(
        "int(details.delivery_no) as delivery_no",
        "details.feed as feed",
        "status",
        "rows_loaded",
        "bigint(details.table_rows) as table_rows",
    )
    # Interrupted or crashed steps have no table row count in the log.
    return steps.filter(
        col("table_rows").isNotNull() & col("feed").isin([feed.name for feed in feeds])
    )


def quarantine_bad_records(
    warehouse: Warehouse,
    deliveries: Deliveries,
    feeds: Sequence[Feed],
    delivery_nos: Sequence[int] | None = None,
) -> None:
    """Quarantine bad records with their raw bytes and reason, replacing prior results for the checked deliveries."""
    delivery_nos = delivery_nos or deliveries.numbers()
    with warehouse.log.run(QUARANTINE.process_name) as run:
        warehouse.create(QUARANTINE)
        is_in_scope = col("feed").isin([feed.name for feed in feeds]) & col(
            "delivery_no"
        ).isin(list(delivery_nos))
        retained_records = warehouse.read(QUARANTINE).filter(~is_in_scope)
        bad_records = (
            get_bad_records(deliveries.records(feed, delivery_nos), feed)
            for feed in feeds
        )
        run.rows_loaded = warehouse.replace(
            QUARANTINE, union_all([retained_records, *bad_records])
        )


class _LoadRunner:
    """Run the steps of a single load call, skipping those the run log marks as completed."""

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Sequence[Feed],
        on_start: StepListener | None = None,
    ) -> None:
        for feed in feeds:
            _prepare_table(warehouse, feed)
        self._warehouse = warehouse
        self._feeds = feeds
        self._on_start = on_start
        self._table_rows: dict[str, int] | None = None
        self._outcomes: dict[str, dict[int, str]] = {feed.name: {} for feed in feeds}
        for step in get_completed_steps(warehouse, feeds).collect():
            self._outcomes[step.feed][step.delivery_no] = step.status

    def run(self, deliveries: Deliveries, delivery_nos: Sequence[int]) -> list[int]:
        pending = [
            delivery_no
            for delivery_no in delivery_nos
            if None in self._statuses(delivery_no)
        ]
        for start in range(0, len(pending), DELIVERIES_PER_PASS):
            self._run_pass(deliveries, pending[start : start + DELIVERIES_PER_PASS])
        return [
            delivery_no
            for delivery_no in pending
            if ERROR in self._statuses(delivery_no)
        ]

    def _run_pass(self, deliveries: Deliveries, delivery_nos: Sequence[int]) -> None:
        """Load a batch of deliveries. Feeds are validated concurrently; only table writes must run in order."""
        spark = self._warehouse.spark
        with ScratchDir(spark) as scratch, ThreadPoolExecutor(len(self._feeds)) as pool:

            def stage_feed(feed: Feed) -> StagedFeed:
                return StagedFeed.prepare(
                    deliveries.records(feed, delivery_nos), feed, scratch
                )

            futures = {
                feed.name: pool.submit(
                    inheritable_thread_target(spark)(stage_feed), feed
                )
                for feed in self._feeds
            }
            for delivery_no, feed in product(delivery_nos, self._feeds):
                if delivery_no in self._outcomes[feed.name]:
                    continue
                has_failed = ERROR in self._statuses(delivery_no)
                status = (
                    self._skip(delivery_no, feed)
                    if has_failed
                    else self._load(delivery_no, feed, futures[feed.name])
                )
                self._outcomes[feed.name][delivery_no] = status

    def _skip(self, delivery_no: int, feed: Feed) -> str:
        details = {
            "feed": feed.name,
            "delivery_no": delivery_no,
            "table_rows": self._size(feed),
        }
        self._warehouse.log.skip(feed.table.process_name, **details)
        return SKIPPED

    def _load(
        self, delivery_no: int, feed: Feed, staged_future: Future[StagedFeed]
    ) -> str:
        with self._warehouse.log.run(
            feed.table.process_name, feed=feed.name, delivery_no=delivery_no
        ) as run:
            if self._on_start:
                self._on_start(delivery_no, feed)
            staged = staged_future.result()
            is_stale = any(
                other_no > delivery_no and status == SUCCESS
                for other_no, status in self._outcomes[feed.name].items()
            )
            if rejection_reason := (
                "a later delivery is already loaded"
                if is_stale
                else staged.refusal(delivery_no)
            ):
                run.error_message = f"the file is refused: {rejection_reason}"
            else:
                row_count = _load_staged_file(
                    self._warehouse, staged, delivery_no, run, self._size(feed)
                )
                self._table_rows[feed.name] = row_count
            run.details.update(table_rows=self._size(feed))
        return run.status

    def _statuses(self, delivery_no: int) -> list[str | None]:
        return [outcomes.get(delivery_no) for outcomes in self._outcomes.values()]

    def _size(self, feed: Feed) -> int:
        """Return the table's cached row count. All tables are counted in one query, then each step updates its own."""
        if self._table_rows is None:
            tables = (
                self._warehouse.read(f.table).select(lit(f.name).alias("feed"))
                for f in self._feeds
            )
            self._table_rows = dict(union_all(tables).groupBy("feed").count().collect())
        return self._table_rows.get(feed.name, 0)


def _prepare_table(warehouse: Warehouse, feed: Feed) -> None:
    """Create the feed's table if it does not exist. For upserts, validate the primary key unless it is enforced."""
    warehouse.create(feed.table)
    if feed.mode is LoadMode.UPSERT and not feed.table.has_enforced_key:
        require_primary_key(warehouse.read(feed.table), feed.table.key)


def _load_staged_file(
    warehouse: Warehouse,
    staged: StagedFeed,
    delivery_no: int,
    run: Run,
    table_rows: int,
) -> int:
    """Write an accepted file to its table, which currently has `table_rows` rows, and return the new row count."""
    feed = staged.feed
    summary = staged.files[delivery_no]
    records = staged.good_records(delivery_no)
    if not summary.kept_count and feed.mode is not LoadMode.MIRROR:
        run.rows_loaded = 0
    elif feed.mode is LoadMode.UPSERT:
        run.rows_loaded, is_small = (
            summary.kept_count,
            table_rows + summary.kept_count <= SMALL_UPSERT_ROWS,
        )
        table_rows += warehouse.upsert(
            feed.table,
            records.selectExpr(*feed.columns, SUPPLIED),
            summary.days,
            is_small,
        )
    else:
        df = records.selectExpr(*feed.columns)
        run.rows_loaded = table_rows = warehouse.replace(
            feed.table, df.distinct() if feed.is_keyless else df
        )
    run.details.update(duplicates_dropped=summary.record_count - run.rows_loaded)
    return table_rows

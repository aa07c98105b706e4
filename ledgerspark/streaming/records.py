"""Upserting a feed record by record as it arrives, instead of file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.checks import collect_distinct_dates
from ledgerspark.operators.merge import SUPPLIED, union_all
from ledgerspark.plans.records import is_bad_record, is_valid_record, parse_records
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.feeds import Feed, LoadMode
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.batches import StreamSource, MicroBatch, start_stream
from ledgerspark.streaming.state import get_lineage_table
from ledgerspark.tables import FEED_RECORDS, QUARANTINE


def upsert_arriving_records(
    warehouse: Warehouse, arrivals: StreamSource, feed: Feed
) -> StreamingQuery:
    """Upsert a feed's valid records into its table and quarantine bad records individually.

    Records may arrive in any order. Each column takes its value from the record with the highest delivery and line
    number that supplied it, so a lineage table tracks the source of each current value. Both the max aggregation and
    the upsert are idempotent, so replaying a batch is safe.
    """
    if feed.mode is not LoadMode.UPSERT:
        raise ValueError(
            f"{feed.name} replaces its table as a whole, so it cannot be loaded record by record"
        )
    lineage_table = get_lineage_table(feed)
    for table in (feed.table, lineage_table, QUARANTINE):
        warehouse.create(table)

    def process_batch(batch: MicroBatch) -> int:
        with ScratchDir(warehouse.spark) as scratch:
            parsed = scratch.save(batch.rows)
            if batch.is_new_to(warehouse, QUARANTINE):
                warehouse.append(
                    QUARANTINE,
                    parsed.filter(is_bad_record()).select(*QUARANTINE.columns),
                    batch.progress,
                )
            incoming = _select_supplied_values(parsed.filter(is_valid_record()), feed)
            days = (
                collect_distinct_dates(incoming, lineage_table.day_column)
                if lineage_table.day_column
                else None
            )
            combined = union_all(
                [
                    warehouse.read(lineage_table, days),
                    incoming.withColumn("offered", lit(True)),
                ]
            )
            max_exprs = (
                F.max(name).alias(name) for name in ("offered", *feed.value_columns)
            )
            merged = combined.groupBy(*lineage_table.key).agg(*max_exprs)
            latest = scratch.save(merged.filter("offered").drop("offered"))
            warehouse.upsert(lineage_table, latest)
            return warehouse.upsert(feed.table, _as_updates(latest, feed))

    records = parse_records(arrivals.read(warehouse.spark, FEED_RECORDS), feed)
    return start_stream(warehouse, feed.name, records, arrivals, process_batch)


def _select_supplied_values(records: DataFrame, feed: Feed) -> DataFrame:
    values = (
        when(
            col(f"{SUPPLIED}.{name}"),
            struct("delivery_no", "line_id", col(name).alias("value")),
        ).alias(name)
        for name in feed.value_columns
    )
    return records.select(*feed.table.key, *values)


def _as_updates(latest: DataFrame, feed: Feed) -> DataFrame:
    return latest.select(
        *feed.table.key,
        *(col(f"{name}.value").alias(name) for name in feed.value_columns),
        struct(
            *(col(name).isNotNull().alias(name) for name in feed.value_columns)
        ).alias(SUPPLIED),
    )

"""Internal state tables for the streaming jobs. Each is read only by the stream that owns it."""

from __future__ import annotations

from dataclasses import replace

from ledgerspark.schema import MONEY, Field, Table, fields
from ledgerspark.sources.feeds import FEEDS, Feed, LoadMode
from ledgerspark.tables import DAILY_BALANCES

# Daily sums already applied to the current balances.
APPLIED_DAILY_SUMS = Table(
    "state",
    "balanced_sums",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *fields(MONEY, "credit_amount", "debet_amount"),
    ),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

RECEIVED_BALANCES = Table(
    "state",
    "arrived_balances",
    (*DAILY_BALANCES.fields, Field("month", "date")),
    day_column="month",
)

MONTH_END_BALANCES = replace(
    RECEIVED_BALANCES, name="month_end_balances", key=("account_rk", "month")
)


def get_lineage_table(feed: Feed) -> Table:
    """Return a feed's lineage table definition: the current value, source delivery and line per key and column."""

    def to_lineage_field(field: Field) -> Field:
        return Field(
            field.name, f"struct<delivery_no int, line_id bigint, value {field.type}>"
        )

    columns = tuple(
        field if field.name in feed.table.key else to_lineage_field(field)
        for field in feed.fields
    )
    return replace(
        feed.table, layer="state", name=f"{feed.table.name}_origins", fields=columns
    )


STATE_TABLES = (
    APPLIED_DAILY_SUMS,
    RECEIVED_BALANCES,
    MONTH_END_BALANCES,
    *(get_lineage_table(feed) for feed in FEEDS if feed.mode is LoadMode.UPSERT),
)

"""CSV feed definitions: file formats, target tables and load modes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerspark import tables
from ledgerspark.functions.csv_fields import ISO_DATE_FORMAT, whole_number_text
from ledgerspark.operators.merge import SUPPLIED
from ledgerspark.schema import Field, Table

# Columns added by the warehouse. They must not appear in a file header.
INTERNAL_COLUMNS = ("received_at", "row_seq")


class LoadMode(Enum):
    UPSERT = "insert new keys and overwrite the delivered columns of known ones"
    RELOAD = "replace all rows with the deduplicated records, unless there are none"
    MIRROR = (
        "replace all rows with exactly the records of a file that names every column"
    )


@dataclass(frozen=True)
class Feed:
    """Format and load configuration for one type of source file.

    `numeric_text` lists string columns whose values must be numeric. The optional `transform` is applied to the typed
    records before required-value checks, length checks and deduplication. The feed's file is looked up in a delivery
    by `file_name`, falling back to `<name>.csv`.
    """

    name: str
    table: Table
    mode: LoadMode = LoadMode.UPSERT
    separator: str = ";"
    encoding: str = "utf-8"
    date_form: str = ISO_DATE_FORMAT
    numeric_text: tuple[str, ...] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None
    file_name: str | None = None

    @property
    def file_names(self) -> list[str]:
        return [name for name in (self.file_name, f"{self.name}.csv") if name]

    @property
    def is_keyless(self) -> bool:
        """Whether the feed reloads a table that has no key, replacing it with the file's distinct records."""
        return self.mode is LoadMode.RELOAD and not self.table.key

    @property
    def fields(self) -> list[Field]:
        return [
            field for field in self.table.fields if field.name not in INTERNAL_COLUMNS
        ]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.table.key]

    @property
    def required_values(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.table.key
        ]

    @property
    def required_headers(self) -> list[str]:
        return self.columns if self.mode is LoadMode.MIRROR else self.required_values


def normalize_currency_codes(records: DataFrame) -> DataFrame:
    """Normalize supplied currency codes, which spreadsheets reformat as numbers. Null codes become empty strings."""
    normalized_code = coalesce(whole_number_text(col("currency_code")), lit(""))
    return records.withColumn(
        "currency_code", when(col(f"{SUPPLIED}.currency_code"), normalized_code)
    )


SNAPSHOT_FEED = Feed("ft_balance_f", tables.SNAPSHOTS, date_form="day.month.year")
POSTING_FEED = Feed(
    "ft_posting_f", tables.POSTINGS, LoadMode.RELOAD, date_form="day-month-year"
)
ACCOUNT_FEED = Feed("md_account_d", tables.ACCOUNTS)
CURRENCY_FEED = Feed(
    "md_currency_d",
    tables.CURRENCIES,
    encoding="latin-1",
    numeric_text=("currency_code",),
    transform=normalize_currency_codes,
)
RATE_FEED = Feed("md_exchange_rate_d", tables.RATES, encoding="latin-1")
CHART_FEED = Feed("md_ledger_account_s", tables.CHART)
DEAL_FEED = Feed(
    "rd_deal_info",
    tables.DEALS,
    separator=",",
    encoding="windows-1252",
    file_name="deal_info.csv",
)
PRODUCT_FEED = Feed(
    "rd_product",
    tables.PRODUCTS,
    LoadMode.RELOAD,
    separator=",",
    encoding="windows-1252",
    file_name="product_info.csv",
)
FORM_101_FEED = Feed("f101", tables.FORM_101_COPY, LoadMode.MIRROR)

# Feeds for each layer, in load order within a delivery.
DETAIL_LAYER = (
    SNAPSHOT_FEED,
    POSTING_FEED,
    ACCOUNT_FEED,
    CURRENCY_FEED,
    RATE_FEED,
    CHART_FEED,
)
LOAN_LAYER = (DEAL_FEED, PRODUCT_FEED)
FEEDS = (*DETAIL_LAYER, *LOAN_LAYER, FORM_101_FEED)

"""Source profiling and cross-source checks for diagnosing missing rows in the loan holiday mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from ledgerspark.functions.money import zero_if_null
from ledgerspark.operators.checks import (
    has_null,
    count_by_key,
    filter_not_in,
    count_table_rows,
)
from ledgerspark.operators.merge import union_all
from ledgerspark.plans.dimensions import violated_keys
from ledgerspark.plans.loans import select_deduplicated_deals
from ledgerspark.scratch import materialize
from ledgerspark.tables import DEALS, HOLIDAYS, PRODUCTS

START_DATE_COLUMN = "effective_from_date"
END_DATE_COLUMN = "effective_to_date"
HOLIDAY_CONFLICT_RULES = {
    "planned_before_start": "loan_holiday_finish_date < loan_holiday_start_date",
    "finished_before_start": "loan_holiday_fact_finish_date < loan_holiday_start_date",
    "flagged_without_finish": "loan_holiday_finish_flg and loan_holiday_fact_finish_date is null",
    "finished_without_flag": "not loan_holiday_finish_flg and loan_holiday_fact_finish_date is not null",
}


def profile_effective_dates(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each source's rows per start date and per end date, alongside its total row count."""
    dates = union_all(
        df.unpivot(
            [lit(table.name).alias("table_name")],
            [START_DATE_COLUMN, END_DATE_COLUMN],
            "date_column",
            "date_value",
        )
        for table, df in ((DEALS, deals), (HOLIDAYS, holidays), (PRODUCTS, products))
    )
    table_row_count = F.sum("row_count").over(
        Window.partitionBy("table_name", "date_column")
    )
    return count_by_key(dates, dates.columns).withColumn("table_rows", table_row_count)


def find_missing_dates(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Find deal start dates that are known to be missing from the holiday or product source."""
    deal_start_dates = deals.select(START_DATE_COLUMN).distinct()
    return union_all(
        filter_not_in(deal_start_dates, source, START_DATE_COLUMN).select(
            lit(table.name).alias("source_table"), START_DATE_COLUMN
        )
        for table, source in ((HOLIDAYS, holidays), (PRODUCTS, products))
    )


def find_orphan_products(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Find products referenced by deals but known to be missing from the product table, with their deal counts."""
    referenced_products = deals.groupBy("product_rk").agg(
        count_distinct("deal_rk").alias("deal_count")
    )
    return filter_not_in(referenced_products, products, "product_rk")


def audit_sources(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Report row counts, missing dates, orphan products and key violations in the `LOAN_FINDINGS` schema."""
    sources = {DEALS: deals, HOLIDAYS: holidays, PRODUCTS: products}
    findings = {
        "row_count": count_table_rows(
            {table.name: df for table, df in sources.items()}
        ),
        "missing_date": find_missing_dates(deals, holidays, products).toDF(
            "table_name", "key_date"
        ),
        "orphan_product": find_orphan_products(deals, products)
        .toDF("key_rk", "row_count")
        .withColumn("table_name", lit(PRODUCTS.name)),
        "key_violation": violated_keys(sources).drop("has_null"),
    }
    return union_all(
        df.withColumn("finding", lit(finding)) for finding, df in findings.items()
    )


def audit_mart(
    mart: DataFrame, deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Report a stored mart's size and dates, plus its dates and products (with names) known to be missing upstream.

    Findings use the `LOAN_MART_FINDINGS` schema and each includes its mart row count. The mart is scanned once.
    """
    product_columns = ["product_rk", "product_name"]
    profile = materialize(
        count_by_key(mart, [START_DATE_COLUMN, END_DATE_COLUMN, *product_columns])
    )

    def count_rows_by(*columns: str) -> DataFrame:
        return profile.groupBy(*columns).agg(
            zero_if_null(F.sum("row_count")).alias("row_count")
        )

    findings = {
        "size": count_rows_by(),
        "start_date": count_rows_by(START_DATE_COLUMN),
        "end_date": count_rows_by(END_DATE_COLUMN),
        "date_not_in_deals": filter_not_in(
            count_rows_by(START_DATE_COLUMN), deals, START_DATE_COLUMN
        ),
        "date_not_in_holidays": filter_not_in(
            count_rows_by(START_DATE_COLUMN), holidays, START_DATE_COLUMN
        ),
        "orphan_product": filter_not_in(
            count_rows_by(*product_columns), products, "product_rk"
        ),
    }
    return union_all(
        df.select(lit(finding).alias("finding"), "*").withColumnsRenamed(
            {START_DATE_COLUMN: "date_value", END_DATE_COLUMN: "date_value"}
        )
        for finding, df in findings.items()
    )


def compute_mart_coverage(mart: DataFrame) -> DataFrame:
    """Count mart rows and missing product names per start date, which is null for deals without a holiday."""
    return mart.groupBy(START_DATE_COLUMN).agg(
        count("*").alias("row_count"),
        count_if(isnull("product_name")).alias("unnamed_product_count"),
    )


def find_holiday_conflicts(holidays: DataFrame) -> DataFrame:
    """Find holiday versions whose dates and finish flag are inconsistent, with a row count per violated rule."""
    violated_rules = array_compact(
        array(
            *(when(expr(rule), name) for name, rule in HOLIDAY_CONFLICT_RULES.items())
        )
    )
    findings = holidays.select(*HOLIDAYS.key, explode(violated_rules).alias("conflict"))
    return count_by_key(findings, findings.columns)


def find_unmatched_holidays(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find holiday versions with no deal version starting on the same date, along with the reason.

    Both inputs are reduced to one row per deal and day, then unioned and windowed by start date instead of joined.
    """
    version_starts = union_all(
        [
            select_deduplicated_deals(deals, END_DATE_COLUMN),
            count_by_key(holidays, HOLIDAYS.key),
        ]
    )
    deal_start = when(isnull("row_count"), col(START_DATE_COLUMN))
    deal_window = Window.partitionBy("deal_rk")
    with_deal_coverage = version_starts.withColumns(
        {
            "deal_versions": count(deal_start).over(deal_window),
            "latest_start": F.max(deal_start).over(
                deal_window.orderBy(START_DATE_COLUMN)
            ),
            "covered_to": F.max(END_DATE_COLUMN).over(
                deal_window.orderBy(START_DATE_COLUMN)
            ),
        }
    )
    reason = (
        when(has_null(HOLIDAYS.key), "null_key")
        .when(col("deal_versions") == 0, "unknown_deal")
        .when(col("covered_to") >= col(START_DATE_COLUMN), "inside_version")
        .otherwise("outside_versions")
    )
    unmatched = with_deal_coverage.filter(
        f"row_count is not null and (latest_start = {START_DATE_COLUMN}) is not true"
    )
    return unmatched.select(*HOLIDAYS.key, "row_count", reason.alias("reason"))

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerspark.scratch import materialize

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze", "ba", "do")


def words(
    rng: Random, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    ]


def generate_text(
    rng: Random, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, word_count, syllables))


LONG_TEXT = generate_text(Random(0), 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "𝔘nicode ß İ 漢字 \x00 é",
    "y" * 5_000,
    LONG_TEXT,
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, files: int = 2
) -> DataFrame:
    """Create a DataFrame backed by several Parquet files, so that operators run on multiple partitions."""
    names = [column.split()[0] for column in schema.split(", ")]
    rows = pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in rows])
    return materialize(
        spark.createDataFrame(rows if len(rows) else [], schema).repartition(files)
    )


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with ids starting at 0, plus any extra (doc_id, text) rows."""
    return table(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def count_shuffles(df: DataFrame) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )

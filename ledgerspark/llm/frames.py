"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from ledgerspark.llm.text import iter_slices

BROADCAST_BYTES = 2**23
# Spark's default batch sizes suit numeric data. Document batches reach tens of MB, and a task holds several copies.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply `SMALL_BATCH_CONF` for the rest of the session, without overriding explicitly set values."""
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Like `use_small_batches`, but only for the jobs that run inside a `with` block."""
    return working_settings(
        spark,
        {name: spark.conf.get(name, value) for name, value in SMALL_BATCH_CONF.items()},
    )


@contextmanager
def working_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a `with` block. Previously unset keys are unset again on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Like `mapInArrow`, but each task releases unused Arrow memory, which a reused Python worker would retain."""

    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(map_and_release, schema)


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with an operator's internal columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to bounded slices of the `text` column and `extra_cols`."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in iter_slices(columns[0])
            ]
        )

    return arrow_udf(apply_in_slices, return_type)(
        col("text").cast("string"), *extra_cols
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest key hashes, regardless of partitioning."""
    sample_hash = uniform_hash(lit("sample"), key)
    # Pre-filter so that each task does not contribute its own `max_rows` rows to the global limit.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_hash < fraction).orderBy(sample_hash).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join `docs` to a bounded sample of `labels` (doc_id, label), adding a `label` of 0 or 1.

    Null labels and ids are ignored. If a document has several labels, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        sample_by_hash(valid_labels, "doc_id", max_rows)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return (
        docs.drop("label")
        .join(broadcast(sampled_labels), "doc_id")
        .dropDuplicates(["doc_id"])
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan a DataFrame of numeric and string columns and add a broadcast hint if it fits in `BROADCAST_BYTES`."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    size_bytes = df.agg(F.sum(sum(string_sizes, lit(8 * len(df.columns))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df

"""Approximate nearest neighbour search using multi-index hashing.

Vectors are encoded as binary codes and sharded. Each query block is searched against each shard in a task of bounded
size, which uses a multi-index to retrieve all codes within a Hamming radius and reranks them by exact inner product.
The radius is calibrated by running a brute-force search on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
)

from ledgerspark.llm.arrays import to_matrix
from ledgerspark.llm.binary_codes import ItqEncoder, MultiIndex
from ledgerspark.llm.frames import sample_by_hash
from ledgerspark.operators.dedup import keep_any
from ledgerspark.operators.skew import get_shuffle_partitions
from ledgerspark.scratch import ScratchDir, materialize

RESULT_COLUMNS = "query_id long, rank int, vec_id long, score double, hamming int, sample_recall double"
# A block with fewer queries does not justify replicating and indexing every shard again.
MIN_BLOCK_QUERIES = 1_024


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for nearest neighbour search.

    The search uses the smallest radius that achieves `recall` on up to `sample_queries` queries. The ITQ rotation is
    fitted on up to `sample_rows` vectors. `substring_bits` is 8 or 16; prefer 16 when neighbours are very close.
    Each task holds about `shard_rows` vectors and up to about `block_queries` queries.
    """

    recall: float = 0.97
    sample_queries: int = 200
    sample_rows: int = 10_000
    substring_bits: int = 8
    shard_rows: int = 16_384
    block_queries: int = 16_384

    def block_count(self, num_queries: int, num_shards: int, partitions: int) -> int:
        """Return the fewest query blocks that still fill `partitions`, as all vectors are shuffled once per block."""
        parallel_blocks = min(
            math.ceil(partitions / num_shards),
            math.ceil(num_queries / MIN_BLOCK_QUERIES),
        )
        return max(1, math.ceil(num_queries / self.block_queries), parallel_blocks)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, a 1-based `rank`, `vec_id`, the exact double-precision `score`, the `hamming` distance between
    the codes, and `sample_recall` measured against brute force. Ties go to the smaller id, and a query never matches
    its own id. The radius is widened if it contains fewer than `k` vectors, so a query gets fewer than `k` results
    only when there are not enough vectors.

    Rows are dropped if their id is null, or if their vector is null, is zero, has a null or non-finite component, or
    differs from the most common dimension in `vectors`. Duplicate ids are resolved by keeping the greatest vector.
    Other columns are ignored. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    with ScratchDir(spark) as scratch:
        vectors = scratch.save(_clean_vectors(vectors))
        dim_stats = vectors.groupBy(size("embedding").alias("width")).agg(
            count("*").alias("rows"), F.max("norm")
        )
        if not (most_common := dim_stats.orderBy(desc("rows"), "width").first()):
            return spark.createDataFrame([], RESULT_COLUMNS)
        dim, num_vectors, max_norm = most_common
        vectors, queries = (
            df.filter(size("embedding") == dim)
            for df in (vectors, _clean_vectors(queries))
        )

        sample = (
            sample_by_hash(vectors, "vec_id", config.sample_rows)
            .toArrow()
            .sort_by("vec_id")
        )
        itq = ItqEncoder.fit(_to_float64_matrix(sample["embedding"]), max_norm)
        vector_df = _with_binary_codes(vectors, itq.stored)
        query_df = scratch.save(_with_binary_codes(queries, itq.asked))
        num_shards = math.ceil(num_vectors / config.shard_rows)

        exact = _search(
            vector_df,
            num_shards,
            sample_by_hash(query_df, "vec_id", config.sample_queries),
            k,
            None,
            config,
        )
        distances = np.sort(exact.select("hamming").toArrow()["hamming"].to_numpy())
        if not len(distances):
            return spark.createDataFrame([], RESULT_COLUMNS)
        radius = int(distances[math.ceil(config.recall * len(distances)) - 1])
        neighbours = _search(vector_df, num_shards, query_df, k, radius, config)
        return materialize(
            neighbours.withColumn(
                "sample_recall", lit(float(np.mean(distances <= radius)))
            )
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    with_norm = df.select(col("vec_id").cast("long"), "embedding", norm.alias("norm"))
    # Spark orders NaN above infinity, so the upper bound also filters out NaN.
    return keep_any(
        with_norm.filter("vec_id is not null and norm > 0 and norm < double('inf')"),
        ["vec_id"],
    )


def _to_float64_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(embeddings).astype(np.float64)


def _with_binary_codes(
    df: DataFrame, encode: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @arrow_udf("long")
    def encode_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(encode(_to_float64_matrix(embeddings)))

    return df.select("vec_id", "embedding", encode_udf("embedding").alias("code"))


def _search(
    vector_df: DataFrame,
    num_shards: int,
    query_df: DataFrame,
    k: int,
    radius: int | None,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's top `k` matches across all shards. Uses brute force if `radius` is None."""
    num_blocks = config.block_count(
        query_df.count(), num_shards, get_shuffle_partitions(query_df.sparkSession)
    )

    def bucket_and_replicate(
        df: DataFrame, key: str, num_buckets: int, replica_key: str, replicas: int
    ) -> DataFrame:
        bucketed = df.withColumn(key, pmod(F.hash("vec_id"), num_buckets))
        return bucketed.withColumn(
            replica_key, explode(sequence(lit(0), lit(replicas - 1)))
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, radius, config.substring_bits)

    by_shard = bucket_and_replicate(
        vector_df, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    by_block = bucket_and_replicate(
        query_df, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    matches = by_shard.cogroup(by_block).applyInArrow(
        search, "query_id long, vec_id long, score double, hamming int"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
    ).filter(col("rank") <= k)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, radius: int | None, substring_bits: int
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "hamming": pa.int32(),
        }
    )
    if not len(shard) or not len(block):
        return schema.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_float64_matrix(shard["embedding"])
    index = MultiIndex(shard["code"].to_numpy(), substring_bits)
    results = []
    queries = zip(
        block["vec_id"].to_numpy(),
        block["code"].to_numpy(),
        _to_float64_matrix(block["embedding"]),
    )
    for query_id, code, query in queries:
        rows = np.arange(len(ids)) if radius is None else index.within(code, radius)
        query_radius = radius
        while len(rows) < min(k + 1, len(ids)):
            query_radius += 1
            rows = index.within(code, query_radius)
        rows = rows[ids[rows] != query_id]
        # Avoid matmul, which could round the scores of identical vectors differently and affect tie-breaking.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        top = _top_k_indices(scores, k)
        results.append(
            (
                np.full(len(top), query_id),
                ids[rows[top]],
                scores[top],
                index.distances(code, rows[top]),
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema.names
    ).cast(schema)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    indices = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]

from __future__ import annotations

import numpy as np
import pytest

from ledgerspark.llm import queries
from ledgerspark.llm.binary_codes import MultiIndex
from ledgerspark.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def assert_near_exact(neighbours, vectors, query_ids, k):
    """Check ranks, scores and recall against an exact search. `vectors` is a matrix indexed by vector id."""
    rows = neighbours.orderBy("query_id", "rank").collect()
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        query_rows, scores = rows[i * k : (i + 1) * k], vectors @ vectors[query_id]
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[row.vec_id] for row in query_rows], rel=1e-12
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        scores[query_id] = -np.inf
        hits += len({row.vec_id for row in query_rows} & set(np.argsort(-scores)[:k]))
    assert hits / len(rows) >= 0.95
    assert hits / len(rows) == pytest.approx(rows[0].sample_recall, abs=0.025)


@pytest.mark.parametrize("substring_bits", [8, 16])
def test_probing_finds_every_code_within_hamming_radius(substring_bits):
    flipped_bits = (
        np.random.default_rng(0).random((3_000, 64))
        < np.linspace(0, 0.6, 3_000)[:, None]
    )
    codes = np.packbits(flipped_bits, axis=1).view(np.int64).ravel() ^ -0x1234_5678_9ABC
    index = MultiIndex(codes, substring_bits)
    for radius in (*range(20), 31, 64, 70):
        assert (
            index.within(codes[0], radius).tolist()
            == np.flatnonzero(flipped_bits.sum(axis=1) <= radius).tolist()
        )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in queries.read(spark, data_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    assert_near_exact(
        queries.embedding_neighbours(spark, data_dir),
        vectors,
        range(0, len(vectors), 20),
        k=20,
    )


def test_recall_across_shards_when_norms_dominate_inner_product(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1_500, 100)) + 0.3) * rng.lognormal(0, 0.4, (1_500, 1))
    embeddings = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    config = SearchConfig(
        sample_rows=500, sample_queries=100, shard_rows=400, block_queries=60
    )
    assert_near_exact(
        find_nearest_neighbours(
            embeddings, embeddings.filter("vec_id < 150"), 10, config
        ),
        vectors,
        range(150),
        k=10,
    )


@pytest.mark.parametrize(
    ("query_count", "shards", "blocks"),
    [(0, 1, 1), (3_000, 1, 3), (100_000, 20, 10), (1_638_400, 2_000, 100)],
)
def test_uses_small_blocks_only_to_avoid_empty_partitions(query_count, shards, blocks):
    assert SearchConfig().block_count(query_count, shards, partitions=200) == blocks


def test_handles_ties_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    embeddings = with_conflicting_columns(
        table(spark, rows, VECTOR_SCHEMA), "norm", "code", "shard", "score"
    )
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id not in (1, 2, 3)"), k=5
    )
    assert_rows_equal(
        neighbours.select("query_id", "rank", "vec_id", "score"),
        [(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 1, -1)],
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    vector = np.random.default_rng(2).normal(size=67).tolist()
    embeddings = table(
        spark, [(vec_id, vector) for vec_id in range(900)], VECTOR_SCHEMA
    )
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 1"), 3, SearchConfig(shard_rows=200)
    )
    assert_rows_equal(neighbours.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_returns_empty_output_without_queries_or_candidates(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(0, [1.0])], VECTOR_SCHEMA)
    assert all(
        find_nearest_neighbours(*inputs, k=5).isEmpty()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ledgerspark.llm.mixing import MixingConfig, mix_sources
from tests.llm.corpus import LONG_TEXT, uses_python_udf, table, with_conflicting_columns
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SOURCES = ["web"] * 4_000 + ["books"] * 800 + [None] * 200
ROWS = [
    (doc_id, source, "word " * (doc_id % 9)) for doc_id, source in enumerate(SOURCES)
]


def count_tokens_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row[1]] += len(row[2].split()) + 1
    return totals


SOURCE_TOKEN_COUNTS = count_tokens_by_source(ROWS)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, ROWS, DOCUMENT_SCHEMA)


def test_meets_target_entropy_in_every_schedule_window(docs):
    mixed = mix_sources(docs, MixingConfig(target_entropy=0.9, max_epochs=10))
    rows = mixed.orderBy("position").collect()
    weights = {row.source: row.weight for row in rows}
    token_counts = count_tokens_by_source(rows)

    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.9, abs=1e-6)
    exponents = [
        math.log(
            weights[name] / weights["web"],
            SOURCE_TOKEN_COUNTS[name] / SOURCE_TOKEN_COUNTS["web"],
        )
        for name in ("books", None)
    ]
    assert exponents[0] == pytest.approx(exponents[1]) and sum(
        weights.values()
    ) == pytest.approx(1)
    assert token_counts == pytest.approx(
        {
            source: weight * SOURCE_TOKEN_COUNTS.total()
            for source, weight in weights.items()
        },
        abs=5,
    )

    sample_counts = Counter(row.doc_id for row in rows)
    assert all(
        abs(sample_counts[doc_id] - token_counts[source] / SOURCE_TOKEN_COUNTS[source])
        < 1
        for doc_id, source, _ in ROWS
    )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for start in range(0, len(rows) - 1_000, 1_000):
        window_counts = count_tokens_by_source(rows[start : start + 1_000])
        assert {
            source: count / window_counts.total()
            for source, count in window_counts.items()
        } == pytest.approx(weights, abs=0.02)
    assert not uses_python_udf(mixed)


def test_max_epochs_overrides_target_entropy(docs):
    token_counts = count_tokens_by_source(
        mix_sources(
            docs, MixingConfig(target_entropy=1, max_epochs=2, budget=10_000)
        ).collect()
    )
    assert token_counts[None] == pytest.approx(
        2 * SOURCE_TOKEN_COUNTS[None], abs=1
    ) and token_counts.total() == pytest.approx(10_000, abs=10)
    with pytest.raises(ValueError, match="3.00 epochs"):
        mix_sources(
            docs, MixingConfig(max_epochs=2, budget=3 * SOURCE_TOKEN_COUNTS.total())
        )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def sample(df, seed):
        return set(
            mix_sources(df, MixingConfig(seed=seed), tokens=lit(1))
            .select("doc_id", "epoch")
            .collect()
        )

    assert (
        sample(docs.repartition(5), seed=0)
        == sample(docs, seed=0)
        != sample(docs, seed=1)
    )


def test_edge_case_rows_from_balanced_sources_are_sampled_once(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        *[(3, "a", "x y")] * 2,
        (None, "a", LONG_TEXT),
        (None, None, LONG_TEXT),
    ]
    mixed = mix_sources(
        with_conflicting_columns(
            table(spark, rows, DOCUMENT_SCHEMA), "draw", "block", "row", "size", "Epoch"
        )
    )
    expected = [
        (doc_id, tokens, 0, "mine")
        for (doc_id, *_), tokens in zip(rows, (1, 1, 3, 3, 200_001, 200_001))
    ]
    assert_rows_equal(mixed.select("doc_id", "tokens", "epoch", "block"), expected)


def test_meets_token_budget_when_a_third_of_ids_are_null(spark):
    rows = [
        (doc_id if doc_id % 3 else None, source, f"{text}{doc_id}")
        for doc_id, source, text in ROWS
    ]
    mixed = mix_sources(table(spark, rows, DOCUMENT_SCHEMA)).collect()
    total_tokens = count_tokens_by_source(rows).total()
    assert count_tokens_by_source(mixed) == pytest.approx(
        {row.source: row.weight * total_tokens for row in mixed}, abs=6
    )
    null_id_flags = [row.doc_id is None for row in mixed if row.source == "web"]
    assert sum(null_id_flags) / len(null_id_flags) == pytest.approx(1 / 3, abs=0.03)


def test_empty_input_returns_empty_output(spark):
    assert mix_sources(table(spark, [], DOCUMENT_SCHEMA)).isEmpty()

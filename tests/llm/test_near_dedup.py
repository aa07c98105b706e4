from __future__ import annotations

from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from ledgerspark.llm import near_dedup, queries
from ledgerspark.llm.minhash import SimilarityConfig
from ledgerspark.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    LONG_TEXT,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def brute_force_dedup(texts):
    def shingles(text):
        parts = (text or "").encode().lower().split()
        return (
            {tuple(parts[at : at + 5]) for at in range(max(len(parts) - 4, 1))}
            if parts
            else set()
        )

    sets, groups = [shingles(text) for text in texts], list(range(len(texts)))
    for (one, first), (other, second) in combinations(enumerate(sets), 2):
        shared = len(first & second)
        if shared and 100 * shared >= 75 * (len(first) + len(second) - shared):
            low, high = sorted((groups[one], groups[other]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(random, base, edits):
    changes = dict(zip(random.sample(range(len(base)), edits), words(random, edits)))
    return [changes.get(place, word) for place, word in enumerate(base)]


@pytest.fixture
def compared_pairs():
    """The numbers of pairs whose full sets are compared, step by step."""
    confirmed = near_dedup._PostingListMerger._confirmed
    counts = []

    def counting(merger, pairs):
        counts.append(pairs.count())
        return confirmed(merger, pairs)

    with patch.object(near_dedup._PostingListMerger, "_confirmed", counting):
        yield counts


def test_the_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = [
        row.text
        for row in queries.read(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert_rows_equal(queries.near_dedup(spark, data_dir), brute_force_dedup(texts))


@patch.multiple(near_dedup, CHUNK_NODES=10, EFFORT_FACTOR=3)
@pytest.mark.usefixtures("small_hot_keys")
def test_no_link_is_lost_in_crowded_lists_chains_or_at_the_threshold(
    spark, compared_pairs
):
    random = Random(1)
    base = words(random, 120)
    passage = words(random, 100)
    texts = [apply_random_edits(random, base, random.randint(1, 5)) for _ in range(200)]
    texts += [passage + words(random, random.randint(10, 40)) for _ in range(80)]
    for _ in range(30):
        texts.append(apply_random_edits(random, texts[-1], 2))
    for length in range(34, 124, 3):
        whole = words(random, 4 + (length - 4) // 3 * 4)
        texts += [whole, whole[:length], whole[1 - length :]]
    random.shuffle(texts := [" ".join(text) for text in texts])
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, texts)),
        brute_force_dedup(texts),
    )
    assert len(compared_pairs) > 1


def test_a_large_group_costs_about_one_comparison_per_member(spark, compared_pairs):
    random = Random(2)
    base = words(random, 300)
    texts = [" ".join(apply_random_edits(random, base, 3)) for _ in range(3_000)] + [
        " ".join(base)
    ] * 3_000
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, texts))
        .groupBy("component_id")
        .count(),
        [(0, 6_000)],
    )
    assert sum(compared_pairs) < 3_300


def test_odd_rows(spark):
    text = generate_text(Random(3), 100)
    long_words = "a" * 40
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\ttWO",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    texts += [
        f"{long_words}b",
        f"{long_words}c",
        "z\x00",
        "z",
        LONG_TEXT,
        LONG_TEXT[:600_000],
        LONG_TEXT[9_000:],
        text,
    ]
    odd_rows = [
        (50, f"{text} more"),
        (50, f"{text} more"),
        (None, f"{text} else"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, *odd_rows),
        "node",
        "size",
        "digest",
        "kept",
        "component_id",
    )
    expected = [
        *brute_force_dedup(texts),
        *[(50, 97, 19, False)] * 2,
        (None, 97, 19, False),
        (None, 1, None, True),
    ]
    assert_rows_equal(find_near_duplicate_groups(docs), expected)
    kept = drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    assert_rows_equal(kept.select("doc_id"), [row[:1] for row in expected if row[3]])


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    random = Random(4)
    copied, unrelated, repeated, anonymous, tied = (
        generate_text(random, 100) for _ in range(5)
    )
    staying = [
        (1, copied),
        (2, unrelated),
        (3, repeated),
        (5, " "),
        (5, " "),
        (None, None),
    ]
    going = [(2, f"{copied} more"), (None, copied), (3, repeated), (3, repeated)]
    ties = [
        (None, anonymous),
        (None, f"{anonymous} more"),
        (4, tied),
        (4, f"{tied} more"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [], *staying, *going, *ties),
        "row",
        "row_hash",
        "identity",
        "goes",
    )
    kept = drop_near_duplicates(docs).selectExpr(
        "doc_id", "replace(text, ' more')", "row"
    )
    assert_rows_equal(
        kept, [(*row, "mine") for row in (*staying, (None, anonymous), (4, tied))]
    )


def test_an_empty_table_stays_empty(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_the_match_threshold_follows_from_the_miss_rate():
    assert (
        SimilarityConfig().min_collisions
        == 32
        < SimilarityConfig(miss_rate=0.01).min_collisions
    )
    with pytest.raises(ValueError, match="enough coordinates"):
        SimilarityConfig(coordinates=4)

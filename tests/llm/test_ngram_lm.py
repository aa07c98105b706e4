from __future__ import annotations

import math
from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from ledgerspark.llm import ngram_lm, queries
from ledgerspark.llm.ngram_lm import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def split(text):
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts, order):
    """Count n-grams up to `order`. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(split, texts):
        counts.update(
            words[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
        counts[()] += len(words)
    return counts


def log_score(text, counts, order, in_corpus):
    doc_counts = count_ngrams([text] * in_corpus, order)

    def score_with_backoff(ngram):
        ngram_count, context_count = (
            counts[key] - doc_counts[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (ngram_count or 0.4) / max(context_count, 1)
        return (
            ngram_count / context_count
            if ngram_count
            else 0.4 * score_with_backoff(ngram[1:])
        )

    words = split(text)
    return sum(
        math.log(score_with_backoff(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def assert_ngram_scores(scored, texts, order=3, corpus=None):
    counts = count_ngrams(texts if corpus is None else corpus, order)
    rows = scored.orderBy("doc_id").collect()
    assert [row.n_words for row in rows] == [len(split(text)) for text in texts]
    expected = [log_score(text, counts, order, corpus is None) for text in texts]
    assert [row.log_score for row in rows] == pytest.approx(expected, rel=1e-9)
    for row in rows:
        assert row.perplexity == (
            pytest.approx(math.exp(-row.log_score / row.n_words))
            if row.n_words
            else None
        )


def test_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row.text
        for row in queries.read(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert_ngram_scores(queries.lm_scores(spark, data_dir), texts)
    assert all(
        spark.conf.get(name) != value
        for name, value in ngram_lm.SCORING_SPARK_CONF.items()
    )


@patch.multiple(ngram_lm, BLOCK_BYTES=300, NGRAMS_PER_BUCKET=20_000)
def test_scores_edge_case_rows_across_many_blocks_and_buckets(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 40), SYLLABLES[:2]) for _ in range(80)),
        "the " * 500,
        "A b",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, (len(texts) - 1, "A b"), (None, "a B c")),
        "block",
        "size",
        "n_words",
    )
    assert_ngram_scores(
        score_documents(docs, order=4, waves=3), ["a B c", *texts, "A b"], order=4
    )


def test_scores_against_separate_corpus(spark):
    corpus = ["a b c d", "b c e", None]
    texts = ["a b c e", "d c b a", "unseen", ""]
    assert_ngram_scores(
        score_documents(
            create_documents_df(spark, texts),
            create_documents_df(spark, corpus),
            waves=1,
        ),
        texts,
        corpus=corpus,
    )


@pytest.mark.parametrize("is_own", [True, False], ids=["own counts", "separate corpus"])
def test_salting_limits_group_size_for_word_shared_by_all_blocks(spark, is_own):
    rng = Random(2)
    texts, corpus_texts = (
        [None, *(f"the {generate_text(rng, 9, SYLLABLES[:2])}" for _ in range(120))]
        for _ in range(2)
    )
    corpus = None if is_own else corpus_texts

    def from_blobs_with_row_limit(column, kind=np.int64):
        if len(column) > 60:
            raise MemoryError(f"one group holds {len(column)} rows")
        return np.frombuffer(b"".join(column.to_pylist()), kind)

    with patch.multiple(
        ngram_lm,
        BLOCK_BYTES=1,
        BLOCKS_PER_SALT=20,
        from_blobs=from_blobs_with_row_limit,
    ):
        scored = score_documents(
            create_documents_df(spark, texts),
            corpus and create_documents_df(spark, corpus),
            waves=1,
        )
    assert_ngram_scores(scored, texts, corpus=corpus)


@pytest.mark.parametrize("texts", [[], [None], ["alone in here"]])
def test_scores_empty_or_single_document_corpus(spark, texts):
    assert_ngram_scores(
        score_documents(create_documents_df(spark, texts), waves=2), texts
    )

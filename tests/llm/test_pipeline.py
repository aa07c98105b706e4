"""Tests for the corpus pipeline. The toxic term and all texts defined here are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

import corpus_pipeline
from ledgerspark.llm import queries
from ledgerspark.llm.frames import SMALL_BATCH_CONF, small_batches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "rank",
    "node",
    "kept",
    "tokens",
    "epoch",
    "document",
    "ids",
)


def write_corpus(spark, data_dir, rows, labels):
    with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_receives_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    texts = [generate_text(rng, 100) + " sorbat" * 3 * (i < 20) for i in range(200)]
    texts += [
        texts[50],
        texts[0],
        f"{texts[60]} more",
        *EDGE_CASE_TEXTS[:-1],
        generate_text(rng, 8_000),
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id % 8 else None, None)
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[70]],
        [(n, None, int(n < 20)) for n in range(5, 200)],
    )
    inputs = {}

    def spy_on_stage(name, stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.dtypes == queries.read(spark, sf_dir, "documents").dtypes
            inputs[name] = Counter(
                row.doc_id for row in docs.select("doc_id").collect()
            )
            return stage(spark, docs, sf_dir)

        return name, run_stage

    with patch.object(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    ):
        chunks = corpus_pipeline.run(spark, data_dir).drop("ids").collect()

    assert inputs["toxicity"] - inputs["exact_dedup"] == Counter([*range(20), 201])
    assert inputs["exact_dedup"] - inputs["near_dedup"] == Counter([70, 200, 203, 204])
    assert inputs["near_dedup"] - inputs["mixing"] == Counter([202])
    assert all(doc_id % 8 for doc_id in inputs["mixing"] - inputs["packing"])
    assert {doc_id % 8 for doc_id in inputs["packing"] - inputs["mixing"]} == {0}
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
        == inputs["packing"]
    )


def test_mixing_interleaves_sources_and_separates_repeated_documents(spark):
    rows = [
        (doc_id, "two words", None, "books" if doc_id < 100 else "web", None)
        for doc_id in range(1_000)
    ]
    with small_batches(spark):
        mixed = corpus_pipeline.mix(
            spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
        ).collect()
    assert max(Counter(row.doc_id for row in mixed).values()) == 4
    assert sum(row.doc_id == next_row.doc_id for row, next_row in pairwise(mixed)) <= 3
    books_per_window = [
        sum(row.source == "books" for row in mixed[start : start + 200])
        for start in range(0, 1_000, 200)
    ]
    assert max(books_per_window) - min(books_per_window) <= 10


def test_empty_corpus_returns_empty_output_and_restores_session_conf(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
    assert [spark.conf.get(name, None) for name in SMALL_BATCH_CONF] == [None, None]


@pytest.mark.parametrize(
    ("query", "fold"),
    [
        (queries.language_id, "% 4 = 2"),
        (queries.toxicity_scores, "% 5 = 0"),
        (queries.quality_scores, "% 5 = 0"),
    ],
)
def test_held_out_labels_and_sources_do_not_leak_into_models(
    spark, data_root, tmp_path, query, fold
):
    data_dir = str(data_root / "sf0.001")
    held_out = f"crc32(string(doc_id)) {fold}"
    docs, labels = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs = docs.selectExpr(
        "doc_id",
        "text",
        f"if({held_out}, 'xx', lang) as lang",
        "'other' as source",
        "n_chars",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = (
        f"if({held_out}, 1 - {name}, {name}) as {name}" for name in ("quality", "toxic")
    )
    labels.selectExpr("doc_id", *flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, data_dir))

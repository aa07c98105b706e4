"""Tests for language identification. Both test languages are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import asc_nulls_last

from ledgerspark.llm import queries
from ledgerspark.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    LONG_TEXT,
    SYLLABLES,
    create_documents_df,
    generate_text,
    count_shuffles,
    table,
    with_conflicting_columns,
)

LANGUAGES = {"aa": SYLLABLES, "bb": ("сти", "ру", "ößt", "ка", "ng")}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 50, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(20)
    ]
    return fit_language_model(
        table(
            spark,
            [*rows, (None, "cc"), ("ru", None), ("", "aa")],
            "text string, lang string",
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    joined = queries.language_id(spark, data_dir).join(
        queries.read(spark, data_dir, "documents"), "doc_id"
    )
    accuracy, doc_count = (
        joined.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "count(*)")
        .first()
    )
    assert accuracy > 0.98 and 200 < doc_count < 300


def test_posteriors_match_reference_naive_bayes(spark):
    def count_ngrams(text):
        padded = f" {text} "
        return Counter(
            padded[start : start + n]
            for n in (1, 2)
            for start in range(len(padded) - n + 1)
        )

    training = [("ab ab", "x"), ("ba", "x"), ("bb c", "y")]
    fitted_model = fit_language_model(
        table(spark, training, "text string, lang string"), longest_ngram=2, smoothing=1
    )
    joint_probs = {}
    for lang, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = sum(
            (count_ngrams(text) for text, label in training if label == lang), Counter()
        )
        likelihoods = (
            ((counts[ngram] + 1) / (counts.total() + 2**16)) ** n
            for ngram, n in count_ngrams("ab c").items()
        )
        joint_probs[lang] = prior * math.prod(likelihoods)
    predictions = identify_languages(
        create_documents_df(spark, ["b", "AB, 12 c", "c"]).coalesce(1), fitted_model
    ).filter("doc_id = 1")
    assert predictions.first()[2:] == (
        "x",
        pytest.approx(joint_probs["x"] / sum(joint_probs.values()), rel=1e-4),
    )


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = (
        generate_text(Random(2), 2_000)
        + " "
        + generate_text(Random(3), 9_000, LANGUAGES["bb"])
    )
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [None, "", "12 ?!", LONG_TEXT, mixed_language_text],
            *[(None, "КА")] * 2,
        ),
        "score",
        "x",
    )
    predictions = identify_languages(docs, model)
    rows = predictions.orderBy(asc_nulls_last("doc_id")).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "bb",
        "bb",
    ]
    assert [row.score for row in rows[:5]] == [0, 0, 0, 1, 1]
    assert {row.x for row in rows} == {"mine"} and count_shuffles(predictions) == 0


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = fit_language_model(
        table(spark, [("same", "z"), ("same", "a")], "text string, lang string")
    )
    assert identify_languages(create_documents_df(spark, ["same"]), tied_model).first()[
        2:
    ] == ("a", 0.5)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
    empty_model = fit_language_model(table(spark, [], "text string, lang string"))
    assert identify_languages(
        create_documents_df(spark, ["text"]), empty_model
    ).first()[2:] == ("und", 0)

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last

from ledgerspark.llm import factorization, queries
from ledgerspark.llm.factorization import SparseRows
from ledgerspark.llm.frames import sample_labelled_docs
from ledgerspark.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    count_shuffles,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
SPARSE_ROWS = SparseRows(
    np.array([0, 2, 3, 1, 2]), np.array([1, 0.5, -2, 3, 1]), np.array([0, 3, 3, 5])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (4, 3))


def test_sum_of_squares_identity_matches_pairwise_sum():
    features = list(zip(SPARSE_ROWS.columns[:3], SPARSE_ROWS.values[:3]))
    log_odds = sum(PARAMETERS[i, 0] * x for i, x in features)
    log_odds += sum(
        PARAMETERS[i, 1:] @ PARAMETERS[j, 1:] * x * y
        for (i, x), (j, y) in combinations(features, 2)
    )
    assert factorization.predict_proba(PARAMETERS, SPARSE_ROWS)[:2] == pytest.approx(
        [1 / (1 + np.exp(-log_odds)), 0.5]
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])

    def loss(parameters):
        return -np.log(
            np.abs(1 - labels - factorization.predict_proba(parameters, SPARSE_ROWS))
        ).mean()

    perturbations = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (loss(PARAMETERS + delta) - loss(PARAMETERS - delta)) / 2e-6
        for delta in perturbations
    ]
    assert factorization.compute_gradient(
        PARAMETERS, SPARSE_ROWS, labels
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_word_metadata_interactions(spark):
    rows = [
        (n, ("yes", "no")[n % 2], ("forum", None)[n // 2 % 2], int(n % 2 == n // 2 % 2))
        for n in range(40)
    ]
    docs = table(spark, rows, "doc_id long, text string, site string, label int")
    scored = score_quality(
        docs, fit_quality_model(docs, docs, metadata=["site"], steps=200)
    )
    assert all(abs(row.score - row.label) < 0.1 for row in scored.collect())


def test_classifies_held_out_sample_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_scores = queries.quality_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_scores.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.05


def test_fits_and_scores_edge_case_rows(spark):
    rng = Random(1)
    texts = [
        generate_text(rng, 60).replace(" ", " " if n % 2 else "!! ") for n in range(100)
    ] + EDGE_CASE_TEXTS[:2]
    labels = table(
        spark,
        [*((n, n % 2) for n in range(200)), (None, 1), (0, None), (1, 1)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        with_conflicting_columns(
            create_documents_df(spark, texts), "label", "buckets", "features"
        ),
        labels,
        steps=200,
    )

    text_with_noisy_suffix = LONG_TEXT[:50_000] + LONG_TEXT.replace(" ", "!! ")
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, text_with_noisy_suffix], *[(None, "x")] * 2
        ),
        "score",
        "label",
    )
    scored = score_quality(docs, model)
    scores = [row.score for row in scored.orderBy(asc_nulls_last("doc_id")).collect()]
    assert all(0 <= score <= 1 for score in scores) and count_shuffles(scored) == 0
    assert (
        scores[0] == scores[1]
        and scores[3] == scores[-1] == scores[-2]
        and scores[-3] < 0.5 < scores[-4]
    )


def test_handles_empty_inputs(spark):
    untrained_model = fit_quality_model(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(create_documents_df(spark, ["text"]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_quality(create_documents_df(spark, []), untrained_model).isEmpty()


def test_training_sample_is_bounded_and_deterministic(spark):
    def sample(num_partitions):
        df = spark.range(0, 5_000, 1, num_partitions).selectExpr(
            "id as doc_id", "id % 2 as label"
        )
        return sorted(sample_labelled_docs(df, df, max_rows=100).collect())

    assert len(sample(1)) == 100 and sample(1) == sample(7)

"""Tests for model persistence. All toxic terms are synthetic."""

from __future__ import annotations

from types import MappingProxyType

import pytest
from pyspark.errors import AnalysisException

from ledgerspark.llm import queries
from ledgerspark.llm.cli import main
from ledgerspark.llm.model_files import load_model, save_model
from ledgerspark.llm.quality import QualityModel
from ledgerspark.llm.toxicity import Lexicon
from tests.llm.corpus import create_documents_df
from tests.support import assert_rows_equal

LEXICON = Lexicon(
    MappingProxyType({"sörbat": 0.1, "grex*": 2}), frozenset(["sörbat soup"]), 1 / 3
)


@pytest.mark.parametrize(
    ("scorer", "query"),
    [
        ("language", "language_id"),
        ("toxicity", "toxicity_scores"),
        ("quality", "quality_scores"),
    ],
)
def test_saved_model_matches_refitted_model_on_unlabelled_documents(
    spark, data_root, tmp_path, scorer, query
):
    data_dir = str(data_root / "sf0.001")
    model_path, docs_path, actual_path, expected_path = (
        str(tmp_path / name) for name in ("model", "docs", "stored", "fresh")
    )
    queries.read(spark, data_dir, "documents").drop("lang", "source").write.parquet(
        docs_path
    )

    main(["fit", scorer, data_dir, model_path], spark)
    main(["score", scorer, model_path, docs_path, actual_path], spark)
    main([query, data_dir, expected_path], spark)

    expected = spark.read.parquet(expected_path).drop("held_out", "predicted")
    assert expected.filter("score > 0").count() > 0
    assert_rows_equal(
        spark.read.parquet(actual_path).select(expected.columns), expected
    )


def test_explain_command_uses_saved_lexicon(spark, tmp_path):
    model_path, docs_path, output_path = (
        str(tmp_path / name) for name in ("model", "docs", "output")
    )
    save_model(spark, LEXICON, model_path)
    create_documents_df(spark, ["Sörbat soup for grexes"]).write.parquet(docs_path)
    main(["explain", model_path, docs_path, output_path], spark)
    assert spark.read.parquet(output_path).first().matches == [("grex*", 1, 2)]


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    model_path = str(tmp_path / "model")
    save_model(spark, LEXICON, model_path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, Lexicon({}), model_path)
    with pytest.raises(ValueError, match="complete QualityModel"):
        load_model(spark, QualityModel, model_path)
    assert load_model(spark, Lexicon, model_path) == Lexicon(
        dict(LEXICON.weights), ["sörbat soup"], 1 / 3
    )

"""Tests for toxicity scoring. All toxic terms and their obfuscated spellings are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from ledgerspark.llm import queries
from ledgerspark.llm.folding import normalize_texts, folding_table
from ledgerspark.llm.lexicon_learning import fit_lexicon
from ledgerspark.llm.toxicity import (
    PRIOR_WORDS,
    Lexicon,
    build_automaton,
    drop_toxic,
    explain_toxicity,
    find_matches,
    score_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    count_shuffles,
    table,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {"sorbat": 2, "grex*": 1, "grexlord": 5, "go vanish": 3},
    ["sorbat soup", "the old grexmill"],
    0.005,
)
LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("text", "entries"),
    [
        ("You SORBAT!!! sorbat$$$ @sorbat", ["sorbat"] * 3),
        ("s0rb47 $orb@t ѕоrbаt ｓｏｒｂａｔ sor​bat", ["sorbat"] * 5),
        ("absorbat sorbats 508847", []),
        ("grex grexes grexlord", ["grex*", "grex*", "grexlord"]),
        ("Go,\n vanish", ["go vanish"]),
        ("sorbat soup, you sorbat", ["sorbat"]),
        ("The old grexmill, a new grexmill", ["grex*"]),
    ],
)
def test_finds_lexicon_matches(text, entries):
    (normalized,) = normalize_texts([text], folding_table())
    assert [
        entry for _, entry, _ in find_matches(build_automaton(LEXICON), normalized)
    ] == entries


def test_normalization_preserves_numbers_accents_and_text_boundaries():
    assert normalize_texts(["St0p!t, 100", "", "1", "é É"], folding_table()) == [
        " stopit 100 ",
        " ",
        " 1 ",
        " é é ",
    ]


@pytest.mark.parametrize(
    ("weight", "threshold"), [(-1, 0.1), (float("nan"), 0.1), (1, 0)]
)
def test_lexicon_rejects_invalid_weight_or_threshold(weight, threshold):
    with pytest.raises(ValueError, match="from 0 to 1"):
        Lexicon({"sorbat": weight}, threshold=threshold)


def test_scores_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "sorbat grex", f"{LONG_TEXT} sorbat"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, *[(None, "sorbat")] * 2), "score", "label"
    )
    densities = [
        3 / (2 + PRIOR_WORDS),
        2 / (200_001 + PRIOR_WORDS),
        *[2 / (1 + PRIOR_WORDS)] * 2,
    ]
    expected = [0] * len(EDGE_CASE_TEXTS) + [
        density / (density + LEXICON.threshold) for density in densities
    ]
    scored = score_toxicity(docs, LEXICON)
    assert [
        row.score for row in scored.orderBy(asc_nulls_last("doc_id")).collect()
    ] == pytest.approx(expected)
    filtered = drop_toxic(docs, LEXICON)
    assert sorted(filtered.select("doc_id", "score").collect()) == [
        (n, "mine") for n in (*range(len(EDGE_CASE_TEXTS)), 9)
    ]
    assert count_shuffles(scored) == count_shuffles(filtered) == 0


def test_explanations_list_matches_by_descending_total_weight(spark):
    texts = [
        None,
        "",
        "sorbat soup",
        "s0rbat grex grexes, go vanish",
        f"grex {LONG_TEXT} grexlord",
    ]
    explained = explain_toxicity(
        with_conflicting_columns(create_documents_df(spark, texts), "matches"), LEXICON
    ).orderBy("doc_id")
    tied_matches = [("go vanish", 1, 3), ("grex*", 2, 2), ("sorbat", 1, 2)]
    long_text_matches = [("grexlord", 1, 5), ("grex*", 1, 1)]
    assert [row.matches for row in explained.collect()] == [
        [],
        [],
        [],
        tied_matches,
        long_text_matches,
    ]
    assert explain_toxicity(create_documents_df(spark, []), LEXICON).collect() == []


def test_fit_lexicon_learns_stems_and_exceptions_but_not_duplicated_text(spark):
    rng = Random(1)
    duplicated_text = "quux frob wibble zork " + generate_text(rng, 80)
    toxic_texts = [
        f"{generate_text(rng, 80)} sorbat {generate_text(rng, 2)}" for _ in range(40)
    ]
    toxic_texts += [
        f"grex{generate_text(rng, 1)} {generate_text(rng, 80)}" for _ in range(20)
    ]
    toxic_texts += [
        f"{duplicated_text} {generate_text(rng, 3)} sorbat" for _ in range(20)
    ]
    clean_texts = [
        generate_text(rng, 80) + " sorbat soup" * (i < 5) for i in range(400)
    ] + EDGE_CASE_TEXTS[:-1]
    labels = [
        *((doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(500)),
        (None, 1),
        (100, None),
        (0, 0),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, toxic_texts + clean_texts), "label", "mass"
    )

    lexicon = fit_lexicon(docs, table(spark, labels, LABELS_SCHEMA))

    assert set(lexicon.weights) == {"sorbat", "grex*"} and lexicon.exceptions == [
        "sorbat soup"
    ]
    assert drop_toxic(docs, lexicon).agg(F.min("doc_id"), count("*")).first() == (
        len(toxic_texts),
        len(clean_texts),
    )


def test_classifies_held_out_sample_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_scores = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_scores.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_handles_empty_inputs(spark):
    assert score_toxicity(create_documents_df(spark, []), LEXICON).isEmpty()
    docs = create_documents_df(spark, ["one", "other"])
    for labels in ([], [(0, 1)], [(0, 1), (1, 0)]):
        lexicon = fit_lexicon(docs, table(spark, labels, LABELS_SCHEMA))
        assert {row.score for row in score_toxicity(docs, lexicon).collect()} == {0}

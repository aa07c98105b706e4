"""Tests that tasks retried after executor loss produce the same rows. All texts and chat turns are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import to_json

from ledgerspark.llm import queries
from ledgerspark.llm.chat import format_chats
from ledgerspark.llm.exact_dedup import drop_exact_copies, exact_copy_groups
from ledgerspark.llm.mixing import mix_sources
from tests.llm.corpus import generate_text, table
from tests.support import assert_rows_equal, lost_shuffle_output


@pytest.fixture(scope="module")
def docs(spark):
    """Create skewed documents: a third of the rows share one text and three quarters share one source."""
    rows = [
        (
            n,
            generate_text(Random(n), 20) if n % 3 else "flood",
            "web" if n % 4 else "books",
        )
        for n in range(600)
    ]
    return table(spark, rows, "doc_id long, text string, source string", files=4)


def chats(docs):
    logs = docs.selectExpr(
        "doc_id % 3 * doc_id as conv_id",
        "doc_id as turn",
        "'assistant' as role",
        "text",
    )
    return format_chats(logs).withColumn("loss_spans", to_json("loss_spans"))


@pytest.mark.parametrize(
    "operator", [exact_copy_groups, drop_exact_copies, mix_sources, chats]
)
@pytest.mark.usefixtures("small_hot_keys", "plain_shuffles")
def test_results_are_unchanged_after_shuffle_output_loss(docs, operator, monkeypatch):
    monkeypatch.setattr("ledgerspark.llm.frames.BROADCAST_BYTES", 0)
    result = operator(docs)
    with lost_shuffle_output(result) as expected:
        assert_rows_equal(result, expected)


def test_packing_is_deterministic(docs):
    assert_rows_equal(
        queries.pack_training_chunks(docs), queries.pack_training_chunks(docs)
    )

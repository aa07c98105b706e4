from __future__ import annotations

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col

from ledgerspark.llm import queries
from ledgerspark.llm.bloom import MAX_FILTER_BYTES, build_bloom_predicate
from ledgerspark.llm.exact_dedup import drop_exact_copies, exact_copy_groups
from tests.llm.corpus import LONG_TEXT, create_documents_df, with_conflicting_columns
from tests.support import assert_rows_equal, max_partition_size

TEXTS = [
    "ab",
    "a b",
    "a\vb",
    None,
    "",
    " \n",
    "a b",
    "AB",
    LONG_TEXT,
    f"{LONG_TEXT}!",
    f"{LONG_TEXT}\r",
]
EDGE_CASE_ROWS = [(20, "twice"), (20, "twice"), (None, "twice"), (None, "alone")]


def test_matches_reference_sql_on_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_rows_equal(queries.exact_dedup(spark, str(data_dir)), expected)


@pytest.mark.parametrize(
    "filter_bytes", [MAX_FILTER_BYTES, 8], ids=["roomy filter", "crowded filter"]
)
def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, filter_bytes):
    docs = with_conflicting_columns(
        create_documents_df(spark, TEXTS, *EDGE_CASE_ROWS),
        "text_sha256",
        "rank",
        "row",
        "key",
        "kept",
    )
    groups = exact_copy_groups(docs, filter_bytes).collect()
    expected_groups = {
        0: (1, 3),
        1: (1, 3),
        2: (1, 3),
        3: (5, 3),
        4: (5, 3),
        5: (5, 3),
        6: (6, 1),
        7: (7, 1),
    }
    expected_groups |= {8: (10, 2), 9: (9, 1), 10: (10, 2)}
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in expected_groups.items()
    ]
    expected += [
        (20, 20, 3, True),
        (20, 20, 3, True),
        (None, 20, 3, False),
        (None, None, 1, True),
    ]
    assert_rows_equal([row[:4] for row in groups], expected)
    assert {row.text_sha256 for row in groups if row.keep_id == 1} == {
        sha256(b"ab").hexdigest()
    }

    deduplicated = drop_exact_copies(docs, filter_bytes)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "rank"),
        [(doc_id, "mine") for doc_id in (1, 5, 6, 7, 9, 10, 20, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_copy_groups(create_documents_df(spark, [])).isEmpty()
        and drop_exact_copies(create_documents_df(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(
    ("filter_bytes", "most_false_alarms"), [(MAX_FILTER_BYTES, 600), (100_000, 3_000)]
)
def test_bloom_filter_matches_all_duplicates_with_few_false_positives(
    spark, filter_bytes, most_false_alarms
):
    values = spark.range(0, 300_000, 1, 3).union(spark.range(1_000))
    candidates = values.filter(
        build_bloom_predicate(values, col("id"), times=2, max_bytes=filter_bytes)
    )
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert true_positives == 2_000 and false_positives < most_false_alarms


@pytest.mark.usefixtures("small_hot_keys", "plain_shuffles")
def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    docs = spark.range(0, 3_000, 1, 8).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'flood', string(id)) as text"
    )
    skewed_group = exact_copy_groups(docs).filter("group_size = 1000")
    assert skewed_group.count() == 1_000 and max_partition_size(skewed_group) <= 500

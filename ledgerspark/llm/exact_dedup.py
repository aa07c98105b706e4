"""Two-pass exact deduplication with a Bloom prefilter.

The first pass hashes every text and identifies candidate duplicates. The second shuffles and compares only those
candidates; all other rows skip the shuffle. A false positive costs one shuffled row but does not affect the result.

Texts are duplicates if they are identical after removing all ASCII whitespace, so null, empty and blank texts are all
equal. Texts are hashed without truncation. Among duplicates, the longest text is kept because it preserves the most
formatting; ties are broken by smallest `doc_id`, with nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    replace,
    sha2,
    struct,
)

from ledgerspark.llm.bloom import MAX_FILTER_BYTES, build_bloom_predicate
from ledgerspark.llm.text import WHITE_SPACE
from ledgerspark.operators.skew import find_hot_keys_from_counts, salted_join
from ledgerspark.scratch import ScratchDir


def exact_copy_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the canonical document), `group_size`, `kept` and `text_sha256` for every row.

    Every occurrence of a duplicate row is returned and counted, with the same `kept` value. Other columns are ignored,
    and empty input produces an empty result.
    """
    scratch = ScratchDir(docs.sparkSession)
    hashes, is_candidate = _build_duplicate_prefilter(docs, scratch, max_filter_bytes)
    candidates = scratch.save(hashes.filter(is_candidate))
    keep_id = F.min("rank")["doc_id"].alias("keep_id")
    group_size = count("*").alias("group_size")
    groups = scratch.save(candidates.groupBy("text_sha256").agg(keep_id, group_size))
    candidates_with_groups = salted_join(
        candidates,
        groups,
        find_hot_keys_from_counts(groups, "text_sha256", "group_size"),
    )
    unique_docs = hashes.filter(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return unique_docs.unionByName(candidates_with_groups).select(
        "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
    )


def drop_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one row per text, even when entire rows are duplicated. All columns are preserved, regardless of name."""
    with ScratchDir(docs.sparkSession) as scratch:
        hashes, is_candidate = _build_duplicate_prefilter(
            docs, scratch, max_filter_bytes
        )
        # Filter candidates by ID to avoid rehashing all other texts.
        is_candidate = build_bloom_predicate(
            hashes.filter(is_candidate),
            col("doc_id").cast("long"),
            max_bytes=max_filter_bytes,
        )
    candidates = docs.filter(is_candidate).select(
        struct("*").alias("row"), _text_hash(), _dedup_sort_key()
    )
    canonical_docs = candidates.groupBy("text_sha256").agg(
        min_by("row", "rank").alias("row")
    )
    return docs.filter(~is_candidate).union(canonical_docs.select("row.*"))


def _build_duplicate_prefilter(
    docs: DataFrame, scratch: ScratchDir, max_filter_bytes: int
) -> tuple[DataFrame, Column]:
    hashes = scratch.save(
        docs.select(col("doc_id").cast("long"), _text_hash(), _dedup_sort_key())
    )
    return hashes, build_bloom_predicate(
        hashes, col("text_sha256"), times=2, max_bytes=max_filter_bytes
    )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _text_hash() -> Column:
    text = _text_or_empty()
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return sha2(text, 256).alias("text_sha256")


def _dedup_sort_key() -> Column:
    doc_id = col("doc_id").cast("long")
    sort_fields = {
        "brevity": -length(_text_or_empty()),
        "is_anonymous": doc_id.isNull(),
        "doc_id": doc_id,
    }
    return struct(*(value.alias(name) for name, value in sort_fields.items())).alias(
        "rank"
    )

"""Document scoring with a count-based Stupid Backoff n-gram language model (Brants et al., 2007).

Documents are exploded into n-grams, which are hash-partitioned into buckets and aggregated into a count table. The
table is joined back to the n-grams by bucket, and word scores are summed per document. The model grows with the corpus
and is never broadcast or collected.

There are about a thousand n-grams per document, so they are shuffled in batches. Each block of documents emits one row
per bucket containing its sorted, distinct n-grams, and the join returns their counts in the same order. Document ids
and positions are not shuffled with them, and even the most frequent n-gram appears only once per block. When there are
many blocks, buckets are salted by block and aggregated in two stages, so no task has to read from every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    exp,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from ledgerspark.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    to_binary_array,
)
from ledgerspark.llm.frames import select_text_columns, working_settings
from ledgerspark.llm.text import hash_ngrams, iter_slices, hash_words
from ledgerspark.operators.merge import union_all
from ledgerspark.scratch import ScratchDir

BLOCK_BYTES = 2**22
NGRAMS_PER_BUCKET = 2**20
BLOCKS_PER_SALT = 2**18
BLOCK_COLUMNS = (
    "doc_ids array<long>, bounds binary, vocabulary binary, words binary, size long"
)
SCORING_SPARK_CONF = {
    # Delete shuffle files as soon as each wave finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Most counts are small integers, which the default codec compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
}


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    waves: int = 4,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `log_score` (the sum of natural-log word scores) and `perplexity`.

    A word's score is its relative frequency given the longest context it was seen in, up to `order - 1` words,
    multiplied by `backoff` for each context word dropped. Unseen words get a pseudocount of `backoff`. Counts come from
    `corpus` if given, and otherwise from all *other* rows of `docs` (leave-one-out), so a document cannot inflate its
    own score. Text is split on ASCII whitespace, only A to Z are lowercased, and n-grams are identified by 64-bit
    hashes. The join runs in `waves` sequential passes, with only one wave's shuffle files on disk at a time.

    Texts are never truncated. A text that is null or has no words gets a log score of 0 and a null perplexity.
    Every row is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    Empty input returns an empty result.
    """
    spark = docs.sparkSession
    leave_one_out = corpus is None
    with ScratchDir(spark) as scratch, working_settings(spark, SCORING_SPARK_CONF):
        blocks = scratch.save(_build_blocks(docs))
        corpus_blocks = blocks if leave_one_out else scratch.save(_build_blocks(corpus))
        n_corpus_words, n_corpus_blocks = _size(corpus_blocks)
        n_words, n_blocks = (
            (n_corpus_words, n_corpus_blocks)
            if leave_one_out
            else _size(blocks.union(corpus_blocks))
        )
        buckets = waves * max(1, math.ceil(n_words * order / NGRAMS_PER_BUCKET / waves))
        n_salts = max(1, math.ceil(n_blocks / BLOCKS_PER_SALT))

        joined = []
        for wave in range(waves):
            count_ngrams = partial(
                _count_block_ngrams,
                order=order,
                buckets=buckets,
                wave=wave,
                waves=waves,
            )
            corpus_ngrams = None if leave_one_out else count_ngrams(corpus_blocks)
            joined.append(
                scratch.save(
                    _lookup_corpus_counts(count_ngrams(blocks), corpus_ngrams, n_salts)
                )
            )

        def sum_scores(block: pa.Table, counts: pa.Table) -> pa.Table:
            return _sum_scores(
                block, counts, order, backoff, n_corpus_words, leave_one_out
            )

        output_dir, scores = ScratchDir(spark), []
        for wave in range(waves):
            in_wave = pmod(xxhash64("block"), waves) == wave
            grouped = (
                blocks.filter(in_wave)
                .groupBy("block")
                .cogroup(union_all(joined).filter(in_wave).groupBy("block"))
            )
            scores.append(
                output_dir.save(
                    grouped.applyInArrow(
                        sum_scores, "doc_id long, n_words long, log_score double"
                    )
                )
            )
    return union_all(scores).withColumn(
        "perplexity", exp(-try_divide("log_score", "n_words"))
    )


def _size(blocks: DataFrame) -> tuple[int, int]:
    """Return the total word count and the number of blocks."""
    n_words, n_blocks = blocks.agg(F.sum("size"), count("*")).first()
    return n_words or 0, n_blocks


def _build_blocks(docs: DataFrame) -> DataFrame:
    """Return one row per block of documents, with words dictionary-encoded against a per-block vocabulary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], BLOCK_BYTES):
                hashes, offsets = hash_words(batch["text"][rows])
                words = pa.array(hashes.view(np.int64)).dictionary_encode()
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(offsets) - 1], batch["doc_id"][rows]
                        ),
                        "bounds": to_binary_array(offsets),
                        "vocabulary": to_binary_array(words.dictionary.to_numpy()),
                        "words": to_binary_array(words.indices.to_numpy()),
                        "size": [len(hashes)],
                    }
                )

    return (
        select_text_columns(docs)
        .mapInArrow(encode, BLOCK_COLUMNS)
        .withColumn("block", monotonically_increasing_id())
    )


def _iter_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram end positions and hashes for n from 1 to `order`, excluding n-grams that span documents."""
    words = from_blobs(block["vocabulary"], np.uint64).take(
        from_blobs(block["words"], np.int32)
    )
    offsets = from_blobs(block["bounds"])
    position_in_doc = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    for context_length, hashes in enumerate(hash_ngrams(words, order)):
        ends = np.flatnonzero(position_in_doc >= context_length)
        yield ends, hashes[ends - context_length].view(np.int64)


def _count_block_ngrams(
    blocks: DataFrame, order: int, buckets: int, wave: int, waves: int
) -> DataFrame:
    """Return each block's distinct n-grams and their counts for one wave's buckets. Each bucket is a hash range."""

    def partition_ids(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
        return ((hashes >> 32) + 2**31) * n_partitions >> 32

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            wave_hashes = [
                hashes[partition_ids(hashes, waves) == wave]
                for _, hashes in _iter_ngrams(block, order)
            ]
            hashes, counts = np.unique(np.concatenate(wave_hashes), return_counts=True)
            offsets = find_run_offsets(partition_ids(hashes, buckets))
            yield pa.record_batch(
                {
                    "bucket": partition_ids(hashes[offsets[:-1]], buckets),
                    "block": pa.repeat(block["block"][0], len(offsets) - 1),
                    "hashes": to_binary_array(hashes, offsets),
                    "counts": to_binary_array(counts.astype(np.int32), offsets),
                }
            )

    return blocks.mapInArrow(
        count_ngrams, "bucket long, block long, hashes binary, counts binary"
    )


def _lookup_corpus_counts(
    ngrams: DataFrame, corpus: DataFrame | None, n_salts: int
) -> DataFrame:
    """Look up corpus-wide `counts` for each `bucket` and `block` of `ngrams`. Uses `ngrams` if `corpus` is None."""
    # With leave-one-out scoring, an n-gram that occurs once appears in no other document and can be pruned.
    corpus, min_count = (ngrams, 2) if corpus is None else (corpus, 1)
    keys = ["bucket"]
    if n_salts == 1:
        table = _build_count_table(corpus, keys, np.int32, min_count)
    else:
        ngrams, corpus = (
            df.withColumn("salt", pmod(xxhash64("block"), n_salts))
            for df in (ngrams, corpus)
        )
        queries, subtotals = (
            _build_count_table(df, [*keys, "salt"], np.int32) for df in (ngrams, corpus)
        )
        # Look up totals only for each salt's own n-grams to avoid replicating the whole table.
        table = _look_up(
            queries,
            _build_count_table(subtotals, keys, np.int64, min_count),
            keys,
            ["bucket", "salt", "hashes"],
        )
        keys = [*keys, "salt"]
    return _look_up(ngrams, table, keys, ["block", "bucket"])


def _build_count_table(
    ngrams: DataFrame, keys: list[str], count_dtype: DTypeLike, min_count: int = 1
) -> DataFrame:
    """Group by `keys`, returning one row per group with its sorted n-gram hashes and their total counts as int64."""

    def sum_counts(group: pa.Table) -> pa.Table:
        hashes = from_blobs(group["hashes"])
        counts = from_blobs(group["counts"], count_dtype)
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        starts = find_run_offsets(hashes)[:-1]
        totals = np.add.reduceat(counts[sort_order], starts, dtype=np.int64)
        is_frequent = totals >= min_count
        row = {
            "hashes": to_binary_array(hashes[starts[is_frequent]]),
            "counts": to_binary_array(totals[is_frequent]),
        }
        return pa.table({name: group[name][:1] for name in keys} | row)

    return ngrams.groupBy(*keys).applyInArrow(
        sum_counts, ngrams.select(*keys, "hashes", "counts").schema
    )


def _look_up(
    ngrams: DataFrame, table: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Left join `ngrams` to `table`, returning `columns` and the matched `counts`. Unmatched n-grams get 0."""

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        query_hashes, hashes, counts = map(
            from_blobs, (left["hashes"], right["hashes"], right["counts"])
        )
        offsets = lengths_to_offsets(
            pc.binary_length(left["hashes"]).to_numpy() // query_hashes.itemsize
        )
        indices = np.searchsorted(hashes, query_hashes)
        matched_counts = np.where(
            np.append(hashes, 0)[indices] == query_hashes,
            np.append(counts, 0)[indices],
            0,
        )
        return pa.table(
            {name: left[name] for name in columns}
            | {"counts": to_binary_array(matched_counts, offsets)}
        )

    return (
        ngrams.groupBy(*keys)
        .cogroup(table.groupBy(*keys))
        .applyInArrow(join, ngrams.select(*columns, "counts").schema)
    )


def _sum_scores(
    block: pa.Table,
    counts: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    offsets = from_blobs(block["bounds"])
    lengths = np.diff(offsets)
    doc_indices = offsets_to_row_indices(offsets)
    ends_by_order, hashes = zip(*_iter_ngrams(block, order))
    ngram_docs = (
        np.concatenate([doc_indices[ends] for ends in ends_by_order])
        if leave_one_out
        else None
    )
    ngram_counts = _expand_counts(
        from_blobs(counts.sort_by("bucket")["counts"]),
        np.concatenate(hashes),
        ngram_docs,
    )
    unigrams, *higher_orders = np.split(
        ngram_counts, np.cumsum([len(ends) for ends in ends_by_order[:-1]])
    )

    scores = (
        np.maximum(unigrams, backoff)
        / np.maximum(n_corpus_words - leave_one_out * lengths, 1)[doc_indices]
    )
    context_counts = unigrams.copy()
    for ends, ngrams in zip(ends_by_order[1:], higher_orders):
        scores[ends] = np.where(
            ngrams > 0,
            ngrams / np.maximum(context_counts[ends - 1], 1),
            backoff * scores[ends],
        )
        context_counts[ends] = ngrams
    log_scores = row_sums(np.log(scores), offsets)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "log_score": log_scores,
        }
    )


def _expand_counts(
    counts: np.ndarray, hashes: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return the count for each entry of `hashes`. `counts` must be aligned with the sorted, distinct hashes.

    If `doc_indices` is given, subtract each n-gram's occurrences in its own document.
    """
    sort_order = np.argsort(hashes)
    ranks = offsets_to_row_indices(find_run_offsets(hashes[sort_order]))
    sorted_counts = counts[ranks]
    if doc_indices is not None:
        # Make each document's occurrences adjacent. Sorting packed keys is several times faster than a stable sort.
        sort_order = np.sort(ranks << 32 | sort_order) % 2**32
        in_doc_counts = np.diff(find_run_offsets(ranks, doc_indices[sort_order]))
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    expanded = np.empty_like(sorted_counts)
    expanded[sort_order] = sorted_counts
    return expanded

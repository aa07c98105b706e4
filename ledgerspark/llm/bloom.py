"""Counting Bloom filters, built across the cluster and broadcast so they can be probed without a shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, xxhash64

from ledgerspark.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    find_run_offsets,
    mix64,
    to_list_array,
)

# These two settings give a false positive rate of about 0.1% for an unfolded filter.
NUM_HASHES = 3
CELLS_PER_VALUE = 32
SHARD_CELLS = 2**22
BATCHES_PER_UPDATE = 100
MAX_FILTER_BYTES = 2**27


def build_bloom_predicate(
    df: DataFrame, value: Column, times: int = 1, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a predicate that is true if `value` occurs in `df` at least `times` times, with rare false positives.

    Each value increments a few counter cells. The cells are sized to the input and sharded across tasks. Only cells
    that reach `times` set a bit in the broadcast filter, which is folded with bitwise OR if it would exceed
    `max_bytes`. Folding raises the false positive rate but never causes false negatives. Null counts as a value.
    """
    keys = df.select(xxhash64(value).alias("key"))
    required_words = math.ceil(max(df.count(), 1) * CELLS_PER_VALUE / 64)
    word_count = min(required_words, max_bytes // 8)
    cell_count = math.ceil(required_words / word_count) * word_count * 64

    def build_shard_bitmap(
        updates: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _find_saturated_cells(updates, times)

    folded = (
        keys.mapInArrow(
            partial(_build_shard_updates, cell_count=cell_count, times=times),
            "shard long, cells array<int>",
        )
        .groupBy("shard")
        .applyInArrow(build_shard_bitmap, "word long, bits long")
        .groupBy((col("word") % word_count).alias("word"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(word_count, np.int64)
    bitmap[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        cells = _hash_to_cells(keys.to_numpy(), word_count * 64)
        return pa.array(
            ((broadcast_bitmap.value[cells // 64] >> (cells % 64)) & 1).all(axis=1)
        )

    return might_contain(xxhash64(value))


def _hash_to_cells(keys: np.ndarray, cell_count: int) -> np.ndarray:
    seeds = np.arange(NUM_HASHES, dtype=np.uint64) * GOLDEN_GAMMA
    return (mix64(keys.view(np.uint64)[:, None] + seeds) % cell_count).astype(np.int64)


def _build_shard_updates(
    batches: Iterator[pa.RecordBatch], cell_count: int, times: int
) -> Iterator[pa.RecordBatch]:
    """Yield the cells to increment, by shard. Each update lists a cell at most `times` times, even for hot keys."""
    while keys := [
        batch["key"].to_numpy() for batch in islice(batches, BATCHES_PER_UPDATE)
    ]:
        cells, counts = np.unique(
            _hash_to_cells(np.concatenate(keys), cell_count), return_counts=True
        )
        shards, cells = np.divmod(
            np.repeat(cells, np.minimum(counts, times)), SHARD_CELLS
        )
        offsets = find_run_offsets(shards)
        yield pa.record_batch(
            {
                "shard": shards[offsets[:-1]],
                "cells": to_list_array(cells.astype(np.int32), offsets),
            }
        )


def _find_saturated_cells(
    updates: Iterator[pa.RecordBatch], times: int
) -> pa.RecordBatch:
    counters = np.zeros(SHARD_CELLS, np.uint8)
    word_offset = 0
    for batch in updates:
        word_offset = batch["shard"][0].as_py() * SHARD_CELLS // 64
        cells, counts = np.unique(
            from_list_array(batch["cells"])[0], return_counts=True
        )
        counters[cells] = np.minimum(counters[cells] + counts, times)
    bitmap = np.packbits(counters == times, bitorder="little").view("<i8")
    word_indices = np.flatnonzero(bitmap)
    return pa.record_batch(
        {"word": word_offset + word_indices, "bits": bitmap[word_indices]}
    )

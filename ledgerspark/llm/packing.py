"""Packing documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk is in size class k if k chunks of its length fit in a sequence but k + 1 do not, and a sequence of that class
holds exactly k chunks. This needs no searching or sorting, so each task packs its documents as it tokenises them and
no tokens are shuffled. Each task holds at most one open sequence per size class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from ledgerspark.llm.frames import map_batches, select_text_columns
from ledgerspark.llm.tokens import (
    TextEncoder,
    WordEncoder,
    supports_word_encoding,
    load_tokenizer,
)

NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
SEQUENCES_PER_TASK = 2**32
CHUNKS_PER_BATCH = 1_000


class Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    tolerance: float = 0.02,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and assign every token to exactly one sequence of size `capacity`.

    Returns one row per chunk: `doc_id`, its `start` in the document, `length`, `doc_tokens`, `sequence_id`, its
    `offset` in the sequence, and its token `ids` as little-endian uint32. A document is split if it exceeds `capacity`
    or would need more padding than `tolerance` times its length. `by_word` is several times faster and produces the
    same ids for the tokenizers described in `WordEncoder`.

    Null and empty texts produce only the end token, and texts are never truncated. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored. Empty input returns an empty result. Chunks keep
    their input order within a size class, so task retries on stored input produce the same sequences.
    """
    if capacity < 1 or tolerance < 0:
        raise ValueError(
            "the capacity must be positive, and the tolerance must not be negative"
        )
    tokenizer = load_tokenizer(tokenizer_file)
    if by_word and not supports_word_encoding(tokenizer):
        raise ValueError(f"{tokenizer_file} cannot be applied word by word")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        encoder = (WordEncoder if by_word else TextEncoder)(broadcast_tokenizer.value)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                ids = np.append(ids, end_id).astype("<u4")
                for start, length in split_into_chunks(len(ids), capacity, tolerance):
                    yield Chunk(
                        doc_id,
                        start,
                        length,
                        len(ids),
                        ids[start : start + length].tobytes(),
                    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        rows = _assign_positions(
            pack_sequences(iter_chunks(batches), capacity), first_id
        )
        schema = pa.schema(
            [*((name, pa.int64()) for name in NUMERIC_COLUMNS), ("ids", pa.binary())]
        )
        while batch_rows := list(islice(rows, CHUNKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return map_batches(
        select_text_columns(docs),
        pack,
        ", ".join([*(f"{name} long" for name in NUMERIC_COLUMNS), "ids binary"]),
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate chunks into one row per `sequence_id`, with its unpadded `length` and token `ids`.

    Sequences are padded to `capacity`, except those with a power-of-two length, which can be batched as is. Read
    `chunks` from storage, because a retried packing task may produce different sequences on shuffled input.
    """
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated.alias("ids")
    )
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    return sequences.withColumn(
        "ids", rpad("ids", 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    )


def split_into_chunks(
    doc_tokens: int, capacity: int, tolerance: float
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for each chunk. All but the last have the maximum length for their size class."""
    start = 0
    while remaining := doc_tokens - start:
        size_class = capacity // remaining
        within_tolerance = (
            size_class > 0
            and capacity // size_class - remaining <= tolerance * doc_tokens
        )
        length = remaining if within_tolerance else capacity // (size_class + 1)
        yield start, length
        start += length


def pack_sequences(chunks: Iterable[Chunk], capacity: int) -> Iterator[list[Chunk]]:
    open_sequences = defaultdict(list)
    for chunk in chunks:
        size_class = capacity // chunk.length
        open_sequences[size_class].append(chunk)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)
    yield from _pack_leftovers(
        [chunk for sequence in open_sequences.values() for chunk in sequence], capacity
    )


def _pack_leftovers(leftovers: list[Chunk], capacity: int) -> Iterator[list[Chunk]]:
    """Repack the chunks of a task's incomplete sequences across size classes, using first-fit decreasing."""
    leftovers = sorted(leftovers, key=lambda chunk: -chunk.length)
    while leftovers:
        sequence = []
        overflow = []
        remaining_capacity = capacity
        for chunk in leftovers:
            if chunk.length <= remaining_capacity:
                sequence.append(chunk)
                remaining_capacity -= chunk.length
            else:
                overflow.append(chunk)
        yield sequence
        leftovers = overflow


def _assign_positions(
    sequences: Iterable[list[Chunk]], first_id: int
) -> Iterator[dict]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for chunk in sequence:
            yield {**chunk._asdict(), "sequence_id": sequence_id, "offset": offset}
            offset += chunk.length

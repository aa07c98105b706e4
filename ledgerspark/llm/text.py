"""Vectorized word and character operations on batches of text within a task. Null texts are treated as empty.

Texts are processed in slices of bounded size. A text is never split, so one that exceeds the slice size needs memory
proportional to its length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
)

# Word delimiters: space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\v\f\r"
# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**18


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about `target_bytes` each."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(find_run_offsets(ends // target_bytes).tolist())
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts, substituting replacement characters for invalid UTF-8, which Spark allows in strings."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets, padding each text with a space on both sides."""
    joined = "".join(f" {text} " for text in texts)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        [len(text) + 2 for text in texts]
    )


def build_letter_table() -> np.ndarray:
    """Build a boolean lookup table marking which code points are letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def collapse_spaces(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive spaces within each text into a single space."""
    is_space = code_points == ord(" ")
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    return drop_code_points(code_points, offsets, is_repeated_space)


def drop_code_points(
    code_points: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return code_points[~mask], offsets - np.searchsorted(np.flatnonzero(mask), offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the per-text offsets into those hashes."""
    raw = as_bytes(texts)
    joined = b" ".join([b"", *raw, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T

    # Read words in 8-byte blocks. The shift discards any bytes past the end of the word.
    block_counts = (ends - starts + 7) // 8
    block_starts = concat_ranges(starts, block_counts, step=8)
    bytes_left = (np.repeat(ends, block_counts) - block_starts).astype(np.uint64)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(bytes_left, 8))
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + bytes_left), lengths_to_offsets(block_counts)[:-1]
    )
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in raw])
    )


def hash_ngrams(word_hashes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams starting at each position, for n from 1 to `longest`."""
    hashes = word_hashes
    yield hashes
    for offset in range(1, longest):
        hashes = mix64(hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:])
        yield hashes

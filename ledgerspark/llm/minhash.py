"""Executor-side MinHash routines for near-deduplication: shingle sets, signatures and candidate pairs per tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from ledgerspark.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    from_matrix,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
    to_list_array,
    to_matrix,
)
from ledgerspark.llm.text import hash_ngrams, iter_slices, hash_words

# Each signature value stores its coordinate in the lowest byte, so a single value identifies a posting list.
MAX_SIGNATURE_LENGTH = 256
BITMAP_WORDS = 64
SKETCH_TYPES = {
    "size": "long",
    "digest": "string",
    "signature": "array<long>",
    "shingles": "array<long>",
    "bitmap": "array<long>",
}
PAIR_SCHEMA = pa.schema(
    {"source": pa.int64(), "target": pa.int64(), "unfinished": pa.int64()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if the Jaccard similarity of their `words`-word shingle sets is at least `percent`%.

    Signatures have `coordinates` values. The false negative rate is below `miss_rate` for pairs exactly at the
    threshold, and much lower for more similar pairs.
    """

    percent: int = 75
    words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.coordinates > MAX_SIGNATURE_LENGTH or self.min_collisions < 1:
            raise ValueError(
                f"signatures need enough coordinates for the miss rate, and at most {MAX_SIGNATURE_LENGTH}"
            )

    @property
    def min_collisions(self) -> int:
        """Collisions required for a match. Each coordinate collides with probability equal to the Jaccard similarity."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    def is_reached(self, intersection_size, summed_sizes):
        """Return whether two shingle sets meet the Jaccard threshold. Accepts both arrays and columns."""
        return (100 + self.percent) * intersection_size >= self.percent * summed_sizes


def sketch(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, in_full: bool
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its shingle set's size, digest and signature, plus its shingles and bitmap if `in_full`."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            shingle_sets = build_shingle_sets(batch["text"][rows], similarity.words)
            shingles = np.concatenate(shingle_sets)
            offsets = lengths_to_offsets([len(hashes) for hashes in shingle_sets])
            columns = {
                name: batch[name][rows] for name in batch.schema.names if name != "text"
            }
            columns["size"] = np.diff(offsets)
            columns["digest"] = [
                blake2b(hashes, digest_size=16).hexdigest() for hashes in shingle_sets
            ]
            columns["signature"] = from_matrix(
                _compute_signatures(shingles, offsets, similarity.coordinates)
            )
            if in_full:
                columns.update(
                    shingles=to_list_array(shingles, offsets),
                    bitmap=from_matrix(_compute_bitmaps(shingles, offsets)),
                )
            yield pa.record_batch(columns)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_size` words produces one shingle, or none if it is empty.
    """
    word_hashes, offsets = hash_words(texts)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    *_, shingles = hash_ngrams(padded, shingle_size)
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    lengths = np.diff(offsets)
    stops = starts + np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [hashes[find_run_offsets(hashes)[:-1]] for hashes in sorted_shingles]


def _compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    hash_indices = np.arange(num_hashes, dtype=np.uint64)
    min_hashes = np.zeros((len(offsets) - 1, num_hashes), np.uint64)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    # Shingles are already well-mixed hashes, so multiplying by an odd number is a sufficient permutation.
    min_hashes[non_empty] = np.transpose(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in mix64(hash_indices + 1) | 1
        ]
    )
    return mix64(min_hashes) * MAX_SIGNATURE_LENGTH + hash_indices


def _compute_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each shingle set.

    Each shingle flips one bit, so the Hamming distance is a lower bound on the size of the symmetric difference.
    """
    bitmaps = np.zeros((len(offsets) - 1, BITMAP_WORDS), np.uint64)
    word_indices = offsets_to_row_indices(offsets) * BITMAP_WORDS + (
        shingles // 64 % BITMAP_WORDS
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps.ravel(), word_indices, np.uint64(1) << shingles % 64)
    return bitmaps


def merge_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, quota: int
) -> Iterator[pa.RecordBatch]:
    """Generate candidate pairs from posting list tiles, keeping the top `quota` candidates for each probe.

    A tile's probes are compared with its non-probe members, or with each other if there are none. If a probe has more
    than `quota` candidates, `unfinished` holds the posting list's token so the rest can be fetched in a later pass.
    """
    for batch in batches:
        members = _BucketMembers(batch["members"].flatten())
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        pairs = []
        for token, (start, stop) in zip(batch["token"].to_pylist(), pairwise(offsets)):
            tile = np.arange(start, stop)
            probes = tile[members.probes[tile]]
            non_probes = tile[~members.probes[tile]]
            for i, probe in enumerate(probes):
                candidates = members.partners(
                    probe, non_probes if len(non_probes) else probes[:i], similarity
                )
                unfinished = token if len(candidates) > quota else None
                for candidate in candidates[:quota]:
                    source, target = sorted(members.nodes[[probe, candidate]])
                    pairs.append(
                        {"source": source, "target": target, "unfinished": unfinished}
                    )
        yield pa.RecordBatch.from_pylist(pairs, PAIR_SCHEMA)


class _BucketMembers:
    def __init__(self, members: pa.StructArray) -> None:
        self.nodes, self.groups, self.sizes, self.probes = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "component", "size", "probes")
        )
        self.signatures = to_matrix(members.field("signature"))
        # View as unsigned, because for signed integers numpy counts the bits of the absolute value.
        self.bitmaps = to_matrix(members.field("bitmap")).view(np.uint64)
        self.earlier, self.earlier_bounds = from_list_array(members.field("earlier"))

    def partners(
        self, probe: int, candidates: np.ndarray, similarity: SimilarityConfig
    ) -> np.ndarray:
        """Return the `candidates` that pass the collision and similarity filters for `probe`, most likely first."""
        candidates = candidates[self.groups[candidates] != self.groups[probe]]
        collisions = self.signatures[candidates] == self.signatures[probe]
        # Emit each pair only from its shortest shared posting list.
        earlier_coordinates = self.earlier[
            self.earlier_bounds[probe] : self.earlier_bounds[probe + 1]
        ]
        candidates = candidates[
            ~collisions[:, earlier_coordinates].any(axis=1)
            & (collisions.sum(axis=1) >= similarity.min_collisions)
        ]
        if not len(candidates):
            return candidates
        distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        distances = np.maximum(
            distances, np.abs(self.sizes[candidates] - self.sizes[probe])
        )
        summed_sizes = self.sizes[candidates] + self.sizes[probe]
        may_match = similarity.is_reached((summed_sizes - distances) // 2, summed_sizes)
        return candidates[may_match][np.argsort(distances[may_match], kind="stable")]

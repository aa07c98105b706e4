"""Binary quantization of vectors, and multi-index hashing for Hamming search within a shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerspark.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 64
ITQ_ITERATIONS = 30


@dataclass(frozen=True)
class ItqEncoder:
    """Encode vectors as sign bits after a rotation learned by iterative quantization (Gong and Lazebnik, 2011).

    Codes capture only direction, so indexed vectors are augmented with one component that brings them all to the
    maximum norm (`longest`). This reduces maximum inner product search to angular search (Neyshabur and Srebro, 2015).
    """

    longest: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float) -> ItqEncoder:
        """Fit the rotation by alternately quantizing the rotated sample and solving for the best-fitting rotation."""
        points = _project_to_sphere(sample / longest)
        mean = points.mean(axis=0)
        points = points - mean
        random_init = np.random.default_rng(0).normal(size=(points.shape[1], CODE_BITS))
        # A small multiple of the random initialization resolves directions that a small sample leaves underdetermined.
        rotation = _nearest_rotation(random_init)
        for _ in range(ITQ_ITERATIONS):
            rotation = _nearest_rotation(
                points.T @ np.sign(points @ rotation) + 1e-6 * random_init
            )
        return cls(longest, mean, rotation)

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        return self._encode(vectors / self.longest)

    def asked(self, query_vectors: np.ndarray) -> np.ndarray:
        return self._encode(
            query_vectors / np.linalg.norm(query_vectors, axis=1, keepdims=True)
        )

    def _encode(self, scaled: np.ndarray) -> np.ndarray:
        return (
            np.packbits(
                (_project_to_sphere(scaled) - self.centre) @ self.rotation > 0, axis=1
            )
            .view(np.int64)
            .ravel()
        )


class MultiIndex:
    """Multi-index hashing, with one hash table per code substring (Norouzi, Punjani and Fleet, 2012).

    If two codes differ in at most r bits, then by the pigeonhole principle one of their m substrings differs in at most
    r / m. Probing each table within that distance of the query's substring therefore finds all codes within the radius.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self._codes = codes.view(np.uint64)
        self._kind = np.dtype(f"uint{substring_bits}")
        substrings = (
            np.ascontiguousarray(codes).view(self._kind).reshape(len(codes), -1)
        )
        self._first_buckets = np.arange(substrings.shape[1]) << substring_bits
        buckets = (substrings + self._first_buckets).ravel()
        self._rows = np.argsort(buckets, kind="stable") // substrings.shape[1]
        self._bounds = lengths_to_offsets(
            np.bincount(buckets, minlength=substrings.shape[1] << substring_bits)
        )
        self._flipped_bits = np.bitwise_count(np.arange(2**substring_bits))

    def distances(self, code: np.int64, row_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._codes[row_indices] ^ code.view(np.uint64))

    def within(self, code: np.int64, radius: int) -> np.ndarray:
        """Return the sorted row indices of all codes within Hamming distance `radius` of `code`, inclusive."""
        table_count = len(self._first_buckets)
        # The probe radii, each plus one, sum to radius + 1, so a code outside all of them is outside the search radius.
        probe_radii = (radius - np.arange(table_count)) // table_count
        tables, flip_masks = np.nonzero(self._flipped_bits <= probe_radii[:, None])
        buckets = self._first_buckets[tables] + (
            np.array([code]).view(self._kind)[tables] ^ flip_masks
        )
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows[
                concat_ranges(
                    self._bounds[buckets],
                    self._bounds[buckets + 1] - self._bounds[buckets],
                )
            ]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[self.distances(code, candidates) <= radius]


def _project_to_sphere(scaled: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt

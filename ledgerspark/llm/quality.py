"""Document quality classification using a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, col, lit, pmod, rint, xxhash64
from pyspark.sql.types import NumericType

from ledgerspark.llm import factorization
from ledgerspark.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    to_list_array,
)
from ledgerspark.llm.factorization import SparseRows
from ledgerspark.llm.frames import sample_labelled_docs, apply_text_udf
from ledgerspark.llm.text import as_bytes, hash_words

# Byte classes whose relative frequencies are used as features. Non-ASCII bytes count as lowercase letters.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+=@^_~",
    b"/<>[\\]{|}",
)
# Feature vector layout: text statistics, bias term, metadata hash buckets, word hash buckets.
NUM_STATISTICS = len(BYTE_CLASSES) + 6
METADATA_BUCKETS = 2**10
WORD_BUCKETS = 2**13
METADATA_OFFSET = NUM_STATISTICS + 1
WORD_OFFSET = METADATA_OFFSET + METADATA_BUCKETS
NUM_FEATURES = WORD_OFFSET + WORD_BUCKETS
# Clip statistics at this many standard deviations to keep outliers within the training range.
MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    parameters: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    metadata: Sequence[str]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 7,
    steps: int = 600,
    penalty: float = 1e-3,
) -> QualityModel:
    """Train on up to `max_rows` rows of `labels` (doc_id, label), where 1 means high quality. Null labels are ignored.

    Executors reduce each sampled text to at most `NUM_FEATURES` features, and only those are collected. `metadata`
    lists additional feature columns of `docs`. Numeric columns are binned by order of magnitude, other columns are
    categorical, and null is its own category. With no training examples, the model scores every text 0.5.
    """

    def featurise(texts: pa.Array, *buckets: pa.Array) -> pa.Array:
        rows = _extract_features(texts, buckets)
        arrays = [
            to_list_array(rows.columns.astype(np.int16), rows.bounds),
            to_list_array(rows.values, rows.bounds),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    inputs = docs.select(
        "doc_id", "text", array(*_hash_metadata(docs, metadata)).alias("buckets")
    )
    buckets = [col("buckets")[i] for i in range(len(metadata))]
    features = apply_text_udf(
        featurise, "columns array<short>, values array<float>", *buckets
    ).alias("features")
    sample = sample_labelled_docs(inputs, labels, max_rows).select(
        "doc_id", "label", features
    )
    examples = (
        sample.select("doc_id", "label", "features.*").toArrow().sort_by("doc_id")
    )
    if not len(examples):
        return QualityModel(
            np.zeros((NUM_FEATURES, 1 + rank)),
            np.zeros(NUM_STATISTICS),
            np.ones(NUM_STATISTICS),
            metadata,
        )

    rows = SparseRows(
        from_list_array(examples["columns"])[0], *from_list_array(examples["values"])
    )
    statistics = rows.values[rows.columns < NUM_STATISTICS].reshape(-1, NUM_STATISTICS)
    means = statistics.mean(axis=0)
    stds = statistics.std(axis=0) + 0.01
    standardised = _standardise_features(rows, means, stds)
    targets = examples["label"].to_numpy()
    parameters = factorization.train(
        standardised, targets, NUM_FEATURES, rank, steps, penalty
    )
    return QualityModel(parameters, means, stds, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that `text` is high quality. Requires no shuffle.

    Texts are never truncated, and null texts are scored as empty strings. All rows, including duplicates, and all
    other columns are preserved. An existing `score` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.parameters, model.centres, model.spreads)
    )

    def score(texts: pa.Array, *buckets: pa.Array) -> pa.Array:
        parameters, means, stds = broadcast_model.value
        rows = _standardise_features(_extract_features(texts, buckets), means, stds)
        return pa.array(factorization.predict_proba(parameters, rows))

    return docs.withColumn(
        "score", apply_text_udf(score, "double", *_hash_metadata(docs, model.metadata))
    )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return rint(asinh(name))
        return col(name)

    return [
        pmod(xxhash64(lit(name), to_category(name)), METADATA_BUCKETS)
        for name in metadata
    ]


def _extract_features(
    texts: pa.Array, metadata_buckets: Sequence[pa.Array]
) -> SparseRows:
    """Build sparse feature rows. Word buckets use the square root of relative frequency to normalise for length."""
    words, offsets = hash_words(texts)
    row_starts = np.arange(len(texts) + 1) * NUM_FEATURES
    word_indices = (
        offsets_to_row_indices(offsets) * NUM_FEATURES
        + WORD_OFFSET
        + (words % WORD_BUCKETS).astype(np.int64)
    )
    word_indices, counts = np.unique(word_indices, return_counts=True)
    freqs = counts / np.diff(offsets)[word_indices // NUM_FEATURES]

    fixed_columns = np.tile(np.arange(METADATA_OFFSET), (len(texts), 1))
    columns = np.column_stack(
        [
            fixed_columns,
            *(METADATA_OFFSET + bucket.to_numpy() for bucket in metadata_buckets),
        ]
    )
    values = np.ones(columns.shape)
    values[:, :NUM_STATISTICS] = _compute_text_statistics(
        texts, words, offsets, word_indices // NUM_FEATURES, freqs
    )

    indices = np.concatenate([(row_starts[:-1, None] + columns).ravel(), word_indices])
    order = np.argsort(indices, kind="stable")
    indices = indices[order]
    values = np.concatenate([values.ravel(), np.sqrt(freqs)], dtype=np.float32)[order]
    return SparseRows(
        indices % NUM_FEATURES, values, np.searchsorted(indices, row_starts)
    )


def _compute_text_statistics(
    texts: pa.Array,
    words: np.ndarray,
    offsets: np.ndarray,
    bucket_rows: np.ndarray,
    freqs: np.ndarray,
) -> np.ndarray:
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    n_words = np.maximum(np.diff(offsets), 1)
    rows = offsets_to_row_indices(offsets)
    repeated_word_rows = rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])]
    return np.column_stack(
        [
            *(
                np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / n_bytes)
                for byte_class in BYTE_CLASSES
            ),
            np.log(n_words),
            np.log(n_bytes / n_words),
            np.sqrt(np.bincount(repeated_word_rows, minlength=len(texts)) / n_words),
            np.bincount(bucket_rows, minlength=len(texts)) / n_words,
            np.sqrt(np.bincount(bucket_rows, freqs**2, len(texts))),
            np.bincount(bucket_rows, -freqs * np.log(freqs), len(texts))
            / np.log1p(n_words),
        ]
    )


def _standardise_features(
    rows: SparseRows, means: np.ndarray, stds: np.ndarray
) -> SparseRows:
    values = rows.values.copy()
    is_statistic = rows.columns < NUM_STATISTICS
    z_scores = (values[is_statistic].reshape(-1, NUM_STATISTICS) - means) / stds
    values[is_statistic] = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE).ravel()
    return SparseRows(rows.columns, values, rows.bounds)

"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are processed in full and lowercased, with each run of non-letter characters collapsed to one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerspark.llm.arrays import GOLDEN_GAMMA, row_sums
from ledgerspark.llm.frames import apply_text_udf
from ledgerspark.llm.text import (
    as_strings,
    to_code_points,
    build_letter_table,
    iter_slices,
    collapse_spaces,
)

UNDETERMINED = "und"
# Maximum number of cells in the broadcast matrix: 256 languages at the default of 16 bits.
MAX_MODEL_CELLS = 2**24
# Zero-weight placeholder feature for positions whose n-gram would cross into the previous text.
NO_FEATURE = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted naive Bayes model. `log_likelihoods` has one row per language and one column per n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    bits: int


def fit_language_model(
    docs: DataFrame, longest_ngram: int = 4, bits: int = 16, smoothing: float = 0.5
) -> LanguageModel:
    """Fit a model on rows with non-null `text` and `lang`, counting n-grams in `2 ** bits` buckets per language.

    Counts are pre-aggregated per task, so language skew does not affect the shuffle. Duplicate rows are all counted.
    If there are no usable rows, the model has no languages.
    """
    examples = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    max_languages = MAX_MODEL_CELLS >> bits
    docs_per_lang = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"{bits} bits leave room for only {max_languages} languages; use fewer bits"
        )

    count_partition = partial(
        _count_ngrams, languages=list(docs_per_lang), longest=longest_ngram, bits=bits
    )
    partial_counts = examples.mapInArrow(count_partition, "cell long, hits long")
    totals = partial_counts.groupBy("cell").agg(F.sum("hits").alias("hits")).toArrow()
    counts = np.full((len(docs_per_lang), 2**bits), smoothing, np.float64)
    counts.ravel()[totals["cell"].to_numpy()] += totals["hits"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_likelihoods[:, NO_FEATURE] = 0
    doc_counts = np.array(list(docs_per_lang.values()), np.float64)
    return LanguageModel(
        list(docs_per_lang),
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        longest_ngram,
        bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language as `lang_pred` and its posterior probability as `score`, without a shuffle.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages. Ties
    are broken alphabetically. All rows and other columns are preserved; existing `lang_pred` and `score` columns are
    overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_likelihoods, build_letter_table())
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    longest = model.longest_ngram
    bits = model.bits

    def predict(texts: pa.Array) -> pa.Array:
        log_priors, log_likelihoods, is_letter = broadcast_model.value
        codes, offsets = _extract_letters(texts, is_letter)
        # Append `und` as a fallback class, selected only when every other language is ruled out.
        log_joint = np.tile(
            np.append(log_priors, np.finfo(np.float64).min), (len(texts), 1)
        )
        for features in _hash_ngram_features(codes, offsets, longest, bits):
            for lang_index, weights in enumerate(log_likelihoods):
                log_joint[:, lang_index] += row_sums(weights.take(features), offsets)
        log_joint[np.diff(offsets) == 1, :-1] = -np.inf
        best = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        score = np.where(best < len(log_priors), posterior, 0.0)
        return pa.StructArray.from_arrays(
            [labels.take(best), pa.array(score)], ["lang_pred", "score"]
        )

    prediction = apply_text_udf(predict, "lang_pred string, score double")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _extract_letters(
    texts: pa.Array, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets for each text's lowercase words, separated and padded by single spaces.

    A text without letters becomes one space.
    """
    codes, offsets = to_code_points([text.lower() for text in as_strings(texts)])
    return collapse_spaces(
        np.where(is_letter.take(codes), codes, np.uint32(ord(" "))), offsets
    )


def _hash_ngram_features(
    codes: np.ndarray, offsets: np.ndarray, longest: int, bits: int
) -> Iterator[np.ndarray]:
    """For each n, yield the hash bucket of the n-gram ending at each character.

    Together with `offsets`, each array defines a sparse matrix of ones.
    """
    hashes = np.zeros(len(codes), np.uint64)
    for lookback in range(longest):
        hashes = (np.roll(hashes, 1) + codes) * GOLDEN_GAMMA
        features = (hashes >> (64 - bits)).view(np.int64)
        features.put(offsets[:-1, None] + np.arange(lookback), NO_FEATURE, mode="clip")
        yield features


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], longest: int, bits: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 2**bits), np.int64)
    is_letter = build_letter_table()
    lang_offsets = {language: row << bits for row, language in enumerate(languages)}
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            codes, text_offsets = _extract_letters(batch["text"][rows], is_letter)
            cell_offsets = np.repeat(
                [lang_offsets[lang] for lang in batch["lang"][rows].to_pylist()],
                np.diff(text_offsets),
            )
            for features in _hash_ngram_features(codes, text_offsets, longest, bits):
                np.add.at(counts.ravel(), cell_offsets + features, 1)
    counts[:, NO_FEATURE] = 0
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "hits": counts.ravel()[cells]})

"""Learn a toxicity lexicon from labelled documents in any language."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    desc,
    explode,
    flatten,
    length,
    lit,
    size,
    split,
    transform,
    trim,
    when,
)

from ledgerspark.llm.arrays import from_list_array, offsets_to_row_indices
from ledgerspark.llm.folding import normalize_texts, folding_table
from ledgerspark.llm.frames import (
    sample_labelled_docs,
    apply_text_udf,
    select_text_columns,
)
from ledgerspark.llm.text import as_strings
from ledgerspark.llm.toxicity import (
    WILDCARD,
    Lexicon,
    iter_pattern_hits,
    build_automaton,
    find_matches,
    match_density,
)
from ledgerspark.scratch import ScratchDir

STEM_LENGTHS = (4, 5, 6, 7)
LONGEST_WORD = 40
# Minimum support: toxic documents for an entry, and clean documents for an exception.
MIN_TOXIC, MIN_CLEAN = 2, 3
# Minimum ratio of an entry's frequency in toxic text to its frequency in clean text.
MIN_LIFT = 10
# The log-likelihood ratio that an entry must reach.
MIN_LOG_LIKELIHOOD_RATIO = 5
# A toxic document counts as covered once this many of its distinct words are matched.
EXPLAINING_WORDS = 3


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_entries: int = 5_000
) -> Lexicon:
    """Learn entries, weights, exceptions and the threshold from at most `max_rows` of `labels` (doc_id, label).

    Spark counts words and stems by label and keeps the `max_entries` candidates most associated with toxic documents.
    Entries are then selected greedily by marginal gain. Null labels are ignored, and identical texts are deduplicated.
    Unless both toxic and clean examples are present, the lexicon is empty and every text scores 0.
    """
    table = docs.sparkSession.sparkContext.broadcast(folding_table())
    normalized = apply_text_udf(
        lambda texts: pa.array(
            normalize_texts(as_strings(texts), table.value), pa.string()
        ),
        "string",
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sample = sample_labelled_docs(select_text_columns(docs), labels, max_rows)
        examples = scratch.save(
            sample.select("label", normalized.alias("text"))
            .distinct()
            .withColumn("mass", _document_exposure())
        )
        exposures = dict(examples.groupBy("label").sum("mass").collect())
        if len(exposures) < 2:
            return Lexicon({})
        lexicon = Lexicon(
            _select_entries(
                examples,
                _find_candidates(examples, exposures[1] / exposures[0], max_entries),
            )
        )
        lexicon = replace(
            lexicon, exceptions=_find_exceptions(examples, lexicon, max_entries)
        )
        return replace(lexicon, threshold=_fit_threshold(examples, lexicon))


def _words() -> Column:
    return array_distinct(split(trim("text"), " "))


def _document_exposure() -> Column:
    """Count a document's distinct words, since the chance of an incidental match grows with vocabulary size."""
    return size(_words())


def _count_entries_by_label(examples: DataFrame, entries: Column) -> DataFrame:
    exploded = examples.select("label", explode(entries).alias("entry"))
    return exploded.groupBy("entry").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )


def _find_candidates(examples: DataFrame, prior_odds: float, limit: int) -> list[str]:
    def with_stems(word: Column) -> Column:
        stems = (
            when(length(word) >= n, concat(word.substr(1, n), lit(WILDCARD)))
            for n in STEM_LENGTHS
        )
        return array(word, *stems)

    counts = _count_entries_by_label(
        examples, flatten(transform(_words(), with_stems))
    ).filter(length("entry") <= LONGEST_WORD)
    excess_toxic = col("toxic") - MIN_LIFT * prior_odds * col("clean")
    candidates = counts.filter((col("toxic") >= MIN_TOXIC) & (excess_toxic > 0))
    return [
        row.entry
        for row in candidates.orderBy(excess_toxic.desc(), "entry").take(limit)
    ]


def _select_entries(examples: DataFrame, candidates: list[str]) -> dict[str, float]:
    """Select entries greedily by log-likelihood ratio, weighting each by the log of its lift in toxic text.

    A candidate's support excludes its largest document overlap with any one selected entry, which keeps out benign
    words from heavily duplicated toxic texts. When no candidate reaches the threshold, candidates are rescored against
    the toxic documents that are still uncovered.
    """
    if not candidates:
        return {}
    # Break ties in favour of the most specific entry.
    candidates = sorted(
        candidates, key=lambda entry: (entry.endswith(WILDCARD), -len(entry), entry)
    )
    matches = examples.select(
        "label", "mass", _count_matched_words(examples, candidates).alias("found")
    )
    matches = matches.select("label", "mass", "found.*").toArrow()
    is_toxic = matches["label"].to_numpy() == 1
    exposure = matches["mass"].to_numpy().astype(np.float64)
    (entry_indices, offsets), (word_counts, _) = from_list_array(
        matches["entries"]
    ), from_list_array(matches["words"])
    doc_indices = offsets_to_row_indices(offsets)

    def support(doc_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            entry_indices, word_counts * doc_mask[doc_indices], len(candidates)
        )

    def prior_odds(doc_mask: np.ndarray) -> float:
        return exposure[doc_mask].sum() / exposure[~is_toxic].sum()

    toxic_support = support(is_toxic)
    clean_support = support(~is_toxic)
    is_eligible = (
        np.bincount(entry_indices, is_toxic[doc_indices], len(candidates)) >= MIN_TOXIC
    )
    marginal_support = toxic_support
    matched_words = np.zeros(len(is_toxic))
    weights = {}
    while True:
        scores = is_eligible * _log_likelihood_ratio(
            marginal_support, clean_support, prior_odds(is_toxic)
        )
        if (
            scores.max() < MIN_LOG_LIKELIHOOD_RATIO
            and (uncovered := is_toxic & (matched_words < EXPLAINING_WORDS)).any()
        ):
            scores = is_eligible * _log_likelihood_ratio(
                np.minimum(marginal_support, support(uncovered)),
                clean_support,
                prior_odds(uncovered),
            )
        if scores[best := scores.argmax()] < MIN_LOG_LIKELIHOOD_RATIO:
            return weights
        weights[candidates[best]] = float(
            np.log1p(
                toxic_support[best] / prior_odds(is_toxic) / (clean_support[best] + 0.5)
            )
        )
        new_words = np.bincount(
            doc_indices, word_counts * (entry_indices == best), len(is_toxic)
        )
        marginal_support = np.minimum(
            marginal_support, support(is_toxic & (new_words == 0))
        )
        matched_words = matched_words + new_words


def _log_likelihood_ratio(
    toxic_support: np.ndarray, clean_support: np.ndarray, prior_odds: float
) -> np.ndarray:
    """Return the log-likelihood ratio against the null hypothesis that toxic-to-clean match odds equal `prior_odds`."""
    expected_clean = np.maximum(toxic_support + clean_support, 1) / (1 + prior_odds)
    ratio = toxic_support * np.log(
        np.maximum(toxic_support, 1) / (prior_odds * expected_clean)
    )
    ratio += clean_support * np.log(np.maximum(clean_support, 1) / expected_clean)
    return np.where(
        (toxic_support >= MIN_TOXIC) & (toxic_support > clean_support), ratio, 0
    )


def _count_matched_words(examples: DataFrame, candidates: list[str]) -> Column:
    """Return the indices of candidates in a normalised text (`entries`) and their distinct match counts (`words`)."""
    automaton = examples.sparkSession.sparkContext.broadcast(
        build_automaton(Lexicon(dict.fromkeys(candidates, 1)))
    )
    entry_to_index = {entry: index for index, entry in enumerate(candidates)}
    result_type = pa.struct(
        {"entries": pa.list_(pa.int32()), "words": pa.list_(pa.int32())}
    )

    def count_matches(texts: pa.Array) -> pa.Array:
        vocabularies = (
            f" {' '.join(set(text.split()))} " for text in texts.to_pylist()
        )
        hits = (iter_pattern_hits(automaton.value, words) for words in vocabularies)
        match_counts = (
            Counter(entry_to_index[entry] for *_, entry, _ in doc_hits)
            for doc_hits in hits
        )
        return pa.array(
            [(list(counts), list(counts.values())) for counts in match_counts],
            result_type,
        )

    return apply_text_udf(count_matches, "entries array<int>, words array<int>")


def _find_exceptions(examples: DataFrame, lexicon: Lexicon, limit: int) -> list[str]:
    """Find matched words, and bigrams containing them, that occur mostly in clean documents."""
    automaton = examples.sparkSession.sparkContext.broadcast(build_automaton(lexicon))

    def extract_phrases(text: str) -> list[str]:
        phrases = []
        for start, *_ in find_matches(automaton.value, text):
            stop = text.find(" ", start + 1)
            prev_start = max(text.rfind(" ", 0, start), 0)
            next_stop = max(text.find(" ", stop + 1), stop)
            phrases += [
                text[start + 1 : stop],
                text[prev_start + 1 : stop],
                text[start + 1 : next_stop],
            ]
        return phrases

    def extract_batch_phrases(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_phrases(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    counts = _count_entries_by_label(
        examples, array_distinct(apply_text_udf(extract_batch_phrases, "array<string>"))
    )
    exceptions = counts.filter(
        (col("clean") >= MIN_CLEAN) & (col("clean") > 2 * col("toxic"))
    )
    return [row.entry for row in exceptions.orderBy(desc("clean"), "entry").take(limit)]


def _fit_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint between adjacent match densities that minimises classification errors."""
    scored = examples.select(
        match_density(examples.sparkSession, lexicon).alias("density"), "label"
    ).toArrow()
    densities, density_indices = np.unique(
        np.append(scored["density"].to_numpy(), 0), return_inverse=True
    )
    if len(densities) == 1:
        return lexicon.threshold
    error_deltas = np.cumsum(
        np.bincount(
            density_indices[:-1], 2 * scored["label"].to_numpy() - 1, len(densities)
        )
    )
    best_split = error_deltas[:-1].argmin()
    return float(densities[best_split : best_split + 2].mean())

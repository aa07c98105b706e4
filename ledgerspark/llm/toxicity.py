"""Score toxicity with a weighted lexicon, using a single Aho-Corasick pass over each normalized text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerspark.llm.folding import normalize_texts, folding_table
from ledgerspark.llm.frames import apply_text_udf
from ledgerspark.llm.text import as_strings

WILDCARD = "*"
# Smoothing term added to each word count, so that a single match does not inflate the score of a very short text.
PRIOR_WORDS = 200


@dataclass(frozen=True)
class Lexicon:
    """Word and phrase `weights`, where a trailing `*` matches any suffix. Matches inside `exceptions` are ignored.
    A text scores 0.5 when its match weight per word equals `threshold`. Entries are normalized the same way as texts.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    threshold: float = 0.005

    def __post_init__(self) -> None:
        if not (
            self.threshold > 0 and all(weight >= 0 for weight in self.weights.values())
        ):
            raise ValueError(
                "scores from 0 to 1 need a positive threshold, and weights that are not negative"
            )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a `score` column with the toxicity of `text`, from 0 to 1, without a shuffle.

    Texts are never truncated. Texts with no matches, including null and empty ones, score 0. All rows (including
    duplicates) and other columns are preserved; an existing `score` column is overwritten.
    """
    return docs.withColumn("score", _toxicity_score(docs.sparkSession, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, score_threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below `score_threshold`, without adding or overwriting any column. Null texts are kept."""
    return docs.filter(_toxicity_score(docs.sparkSession, lexicon) < score_threshold)


def explain_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a `matches` column that explains the score: each matched `entry` with its `count` and total `weight`.

    Entries are sorted by descending total weight, then alphabetically. Texts with no matches, including null ones, get
    an empty array. All rows and other columns are preserved; an existing `matches` column is overwritten.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (build_automaton(lexicon), folding_table())
    )
    arrow_type = pa.list_(
        pa.struct({"entry": pa.string(), "count": pa.int64(), "weight": pa.float64()})
    )

    def count_matches(text: str) -> list[tuple[str, int, float]]:
        counts = Counter(
            (entry, weight)
            for _, entry, weight in find_matches(broadcast.value[0], text)
        )
        totals = (
            (entry, count, count * weight) for (entry, weight), count in counts.items()
        )
        return sorted(totals, key=lambda total: (-total[2], total[0]))

    def explain(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                count_matches(text)
                for text in normalize_texts(as_strings(texts), broadcast.value[1])
            ],
            arrow_type,
        )

    return docs.withColumn(
        "matches",
        apply_text_udf(
            explain, "array<struct<entry string, count long, weight double>>"
        ),
    )


def match_density(spark: SparkSession, lexicon: Lexicon) -> Column:
    """Return the total weight of the matches in `text`, divided by its smoothed word count."""
    broadcast = spark.sparkContext.broadcast(
        (build_automaton(lexicon), folding_table())
    )

    def compute_densities(texts: pa.Array) -> pa.Array:
        automaton, table = broadcast.value
        densities = [
            sum(weight for *_, weight in find_matches(automaton, text))
            / (text.count(" ") - 1 + PRIOR_WORDS)
            for text in normalize_texts(as_strings(texts), table)
        ]
        return pa.array(densities, pa.float64())

    return apply_text_udf(compute_densities, "double")


def build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Compile the lexicon into an automaton. Patterns include their surrounding spaces to prevent mid-word matches."""
    entries = [
        *lexicon.weights.items(),
        *((phrase, None) for phrase in lexicon.exceptions),
    ]
    automaton = ahocorasick.Automaton()
    for (entry, weight), normalized in zip(
        entries, normalize_texts([entry for entry, _ in entries], folding_table())
    ):
        if normalized.strip():
            pattern = normalized.rstrip() if entry.endswith(WILDCARD) else normalized
            automaton.add_word(pattern, (len(pattern), entry, weight))
    automaton.make_automaton()
    return automaton


def iter_pattern_hits(
    automaton: ahocorasick.Automaton, text: str
) -> Iterator[tuple[int, int, str, float | None]]:
    """Yield (start, stop, entry, weight) for every pattern hit in a normalized text. Exceptions have weight None."""
    for end_index, (length, entry, weight) in (
        automaton.iter(text) if len(automaton) else ()
    ):
        yield end_index + 1 - length, end_index + 1, entry, weight


def find_matches(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[int, str, float]]:
    """Return (start, entry, weight) for the longest match per start in a normalized text, unless in an exception."""
    matches, exception_end = {}, 0
    for start, stop, entry, weight in sorted(
        iter_pattern_hits(automaton, text), key=lambda hit: (hit[0], -hit[1])
    ):
        if weight is None:
            exception_end = max(exception_end, stop)
        elif stop > exception_end:
            matches.setdefault(start, (start, entry, weight))
    return list(matches.values())


def _toxicity_score(spark: SparkSession, lexicon: Lexicon) -> Column:
    return 1 - lexicon.threshold / (match_density(spark, lexicon) + lexicon.threshold)

"""Run a corpus operator on a folder of Parquet tables, or fit a model once and score other documents with it."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import queries
from ledgerspark.llm.language import LanguageModel, identify_languages
from ledgerspark.llm.model_files import load_model, save_model
from ledgerspark.llm.quality import QualityModel, score_quality
from ledgerspark.llm.toxicity import Lexicon, explain_toxicity, score_toxicity
from ledgerspark.session import build_session


class Scorer(NamedTuple):
    kind: type
    fit: Callable[[SparkSession, str], object]
    apply: Callable[..., DataFrame]


QUERIES = (
    queries.exact_dedup,
    queries.near_dedup,
    queries.language_id,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.lm_scores,
    queries.embedding_neighbours,
    queries.chat_formatting,
    queries.source_mixing,
    queries.sequence_packing,
)
SCORERS = {
    "language": Scorer(LanguageModel, queries.language_model, identify_languages),
    "toxicity": Scorer(Lexicon, queries.toxic_lexicon, score_toxicity),
    "quality": Scorer(QualityModel, queries.quality_model, score_quality),
}
ARGUMENTS = {
    "scorer": {"choices": SCORERS},
    "data_dir": {"help": "a folder of <table>.parquet files"},
    "model_dir": {"help": "the folder of a stored model"},
    "documents": {"help": "a Parquet table with a text column"},
    "output": {"help": "a new folder for the result"},
}


def run_query(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str, output: str
) -> None:
    query(spark, data_dir).write.parquet(output)


def fit(spark: SparkSession, scorer: str, data_dir: str, model_dir: str) -> None:
    """Learn the model that a scoring query uses, and store it in a new folder."""
    save_model(spark, SCORERS[scorer].fit(spark, data_dir), model_dir)


def score(
    spark: SparkSession, scorer: str, model_dir: str, documents: str, output: str
) -> None:
    """Add a stored model's scores to any documents, which need no labels."""
    model = load_model(spark, SCORERS[scorer].kind, model_dir)
    SCORERS[scorer].apply(spark.read.parquet(documents), model).write.parquet(output)


def explain(spark: SparkSession, model_dir: str, documents: str, output: str) -> None:
    """Add to any documents the entries of a stored toxicity lexicon that they match."""
    explain_toxicity(
        spark.read.parquet(documents), load_model(spark, Lexicon, model_dir)
    ).write.parquet(output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("ledgerspark.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(described: Callable, action: Callable, *arguments: str) -> None:
        command = commands.add_parser(
            described.__name__, help=described.__doc__, description=described.__doc__
        )
        command.set_defaults(action=action)
        for name in arguments:
            command.add_argument(name, **ARGUMENTS[name])

    for query in QUERIES:
        add(query, partial(run_query, query=query), "data_dir", "output")
    add(fit, fit, "scorer", "data_dir", "model_dir")
    add(score, score, "scorer", "model_dir", "documents", "output")
    add(explain, explain, "model_dir", "documents", "output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    action = arguments.pop("action")
    action(spark or build_session(), **arguments)

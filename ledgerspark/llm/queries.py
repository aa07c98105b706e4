"""Queries that run each corpus operator with its production settings on a directory of `<table>.parquet` files.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding) and `conversations` (conv_id, turn, role, text). Models exclude a fixed fold of the documents from
training and flag it as `held_out`, so that their accuracy can be evaluated from the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ledgerspark.llm.chat import format_chats
from ledgerspark.llm.exact_dedup import exact_copy_groups
from ledgerspark.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from ledgerspark.llm.lexicon_learning import fit_lexicon
from ledgerspark.llm.mixing import mix_sources
from ledgerspark.llm.near_dedup import find_near_duplicate_groups
from ledgerspark.llm.neighbours import find_nearest_neighbours
from ledgerspark.llm.ngram_lm import score_documents
from ledgerspark.llm.packing import pack_documents
from ledgerspark.llm.quality import QualityModel, fit_quality_model, score_quality
from ledgerspark.llm.toxicity import Lexicon, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Reference implementation of `exact_dedup` in DuckDB SQL.
EXACT_DUPLICATE_GROUPS_SQL = r"""
with hashed as (
    select doc_id, length(coalesce(text, '')) as characters,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
    from documents
)
select doc_id, first_value(doc_id) over (partition by text_sha256 order by characters desc, doc_id) as keep_id,
    count(*) over (partition by text_sha256) as group_size, doc_id = keep_id as kept, text_sha256
from hashed
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return exact_copy_groups(read(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    predictions = identify_languages(
        read(spark, data_dir, "documents"), language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, searching the full table."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    chunks = pack_training_chunks(read(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of another."""
    return format_chats(read(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    return _select_predictions(
        score_toxicity(
            read(spark, data_dir, "documents"), toxic_lexicon(spark, data_dir)
        ),
        cut=0.5,
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training schedule with as many tokens as the corpus, reweighted so that no source dominates."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "tokens", "weight", "epoch", "position")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a minimum similarity of 0.75."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return score_documents(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with a model trained on 80% of the labels."""
    return _select_predictions(
        score_quality(
            read(spark, data_dir, "documents"), quality_model(spark, data_dir)
        ),
        cut=0.3,
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    return fit_language_model(
        read(spark, data_dir, "documents").filter(~_in_fold(2, of=4))
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _read_training_labels(spark, data_dir, "quality")
    return fit_quality_model(
        read(spark, data_dir, "documents"), labels, metadata=["n_chars"]
    )


def toxic_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return fit_lexicon(
        read(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def pack_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the tokenizer in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_ID, by_word=True)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read(spark, data_dir, "labels")
        .filter(~_in_fold(0, of=5))
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(scored: DataFrame, cut: float) -> DataFrame:
    predicted = (col("score") >= cut).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )

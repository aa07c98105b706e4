"""Build packed training sequences from raw documents: toxicity filtering, exact and near deduplication, mixing, packing.

Every stage takes (spark, docs, sf_dir), where `sf_dir` contains `documents.parquet` and `labels.parquet`. All stages
but the last preserve the input columns, and empty input gives empty output. See the operators for how nulls, ties and
duplicate rows are handled. Stages can run independently, so each configures the session to use small batches.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from ledgerspark.llm.exact_dedup import drop_exact_copies
from ledgerspark.llm.frames import small_batches, use_small_batches
from ledgerspark.llm.mixing import mix_sources
from ledgerspark.llm.near_dedup import drop_near_duplicates
from ledgerspark.llm.queries import read, toxic_lexicon, pack_training_chunks
from ledgerspark.llm.stages import run_stages
from ledgerspark.llm.toxicity import drop_toxic
from ledgerspark.scratch import ScratchDir
from ledgerspark.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labels in `sf_dir`. Rows with null text are kept."""
    use_small_batches(spark)
    return drop_toxic(docs, toxic_lexicon(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text. All null and blank texts count as duplicates of each other."""
    use_small_batches(spark)
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents without words are kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones, preserving document ids and the total token count.

    Rows are sorted by schedule position. Otherwise a document's repeats would be packed into the same sequence.
    """
    use_small_batches(spark)
    # Wrap each row in a struct so that the operator's output columns cannot overwrite input columns.
    sampled_df = mix_sources(
        docs.select("doc_id", "source", "text", struct("*").alias("document"))
    )
    # Rows with the same id share a position; adding the hash to the sort key spreads them across tasks.
    return (
        sampled_df.select("document", "position")
        .orderBy("position", xxhash64("document.text"))
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows' token ids, repeats included, into 2048-token sequences. Null text yields only the end token."""
    use_small_batches(spark)
    return pack_training_chunks(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage's output is written as Parquet to the shared checkpoint directory and deleted once the next completes.
    Session settings are restored afterwards. For a resumable run, pass `STAGES` to `run_stages` instead.
    """
    docs = read(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    for _, stage in STAGES:
        with cleanup_stack, small_batches(spark):
            scratch = ScratchDir(spark)
            docs = scratch.save(stage(spark, docs, sf_dir))
        cleanup_stack.enter_context(scratch)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "work_dir",
        help="the folder for every stage's result; name it again to resume after a stop",
    )
    arguments = parser.parse_args()
    for receipt in run_stages(
        build_session(), STAGES, arguments.data_dir, arguments.work_dir
    ):
        print(f"{receipt.stage}: {receipt.rows:,} rows in {receipt.location}")

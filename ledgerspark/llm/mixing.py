"""Temperature-based source mixing, using only built-in Spark expressions.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the original distribution
and 0 makes it uniform. The token budget is allocated by weight. Each source's documents are hashed into blocks, every
epoch reads the blocks in a new permutation, and the block that exhausts the budget is truncated at a document
boundary. The sampling plan is built from token counts alone and joined to the documents at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerspark.llm.frames import broadcast_if_small, uniform_hash
from ledgerspark.llm.text import WHITE_SPACE
from ledgerspark.scratch import ScratchDir, materialize

# A single aggregation evaluates every exponent reachable in this many bisection steps.
HALVINGS_PER_PASS = 8
BISECTION_PASSES = 3
MAX_SAMPLE_HASH = 2**63 - 1


@dataclass(frozen=True)
class MixingConfig:
    """Flatten the source distribution until its entropy reaches `target_entropy`, as a fraction of uniform entropy, or
    until a source would exceed `max_epochs`. `budget` is in tokens and defaults to the corpus token count.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0


def mix_sources(
    docs: DataFrame, recipe: MixingConfig = MixingConfig(), tokens: Column | None = None
) -> DataFrame:
    """Resample documents by source weight, so each may appear zero, one or several times.

    Adds `tokens`, the source's `weight`, a zero-based `epoch` and a `position` in [0, 1). When sorted by position, any
    contiguous range contains the sources in proportion to their weights. Each source meets its budget to within half
    a document. `tokens` defaults to the word count of the full text, plus one end-of-text token.

    Every document has at least one token, even if its text or count is null. A null `source` is a separate source.
    Duplicate rows are all counted, and rows with the same source and `doc_id` are sampled together; rows with a null
    id are sampled by text. Other columns are preserved, but any that share a name with the four added columns are
    overwritten. Empty input produces an empty result.
    """
    if tokens is None:
        tokens = regexp_count(col("text").cast("string"), lit(f"[^{WHITE_SPACE}]+")) + 1
    fallback_key = when(
        col("doc_id").isNull(), col("text") if "text" in docs.columns else tokens
    )
    sampling_cols = (
        col("source").cast("string").alias("source"),
        xxhash64(lit(recipe.seed), "doc_id", fallback_key).alias("draw"),
        greatest(tokens.cast("long"), lit(1)).alias("tokens"),
    )
    with ScratchDir(docs.sparkSession) as scratch:
        doc_sizes = scratch.save(docs.select(*sampling_cols))
        source_stats = scratch.save(
            doc_sizes.groupBy("source").agg(
                F.sum("tokens").alias("size"), count("*").alias("docs")
            )
        )
        total_tokens, max_docs = (
            source_stats.agg(F.sum("size"), F.max("docs")).fillna(1).first()
        )
        budget = total_tokens if recipe.budget is None else recipe.budget
        # Use sqrt(max_docs) blocks so that both a source's blocks and a block's documents fit in one task.
        block = pmod("draw", lit(math.isqrt(max_docs))).alias("block")
        weight = _fit_source_weight(source_stats, budget, recipe)
        plan = materialize(
            _build_sampling_plan(
                doc_sizes.select("*", block), weight, budget, recipe.seed
            )
        )

    keyed_docs = docs.select(struct("*").alias("row"), *sampling_cols).select(
        "*", block
    )
    sampled_docs = _join_blocks(keyed_docs, broadcast_if_small(plan)).filter(
        "draw <= last_draw"
    )
    position = (col("before") + uniform_hash("draw", "epoch") * col("taken")) / col(
        "quota"
    )
    added_cols = ["tokens", "weight", "epoch", "position"]
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*added_cols).columns
    ]
    return sampled_docs.withColumn("position", position).select(
        *passthrough_cols, *added_cols
    )


def _fit_source_weight(
    source_stats: DataFrame, budget: int, recipe: MixingConfig
) -> Column:
    """Return an expression for a source's weight in terms of its `size`.

    The exponent is found by bisection, since entropy and repetition both decrease as it increases.
    """

    def meets_constraints(trial: Row) -> bool:
        return (
            trial.entropy <= recipe.target_entropy * math.log(trial.sources)
            and trial.epochs <= recipe.max_epochs
        )

    low, width, steps = 0.0, 1.0, 2**HALVINGS_PER_PASS
    for _ in range(BISECTION_PASSES):
        width /= steps
        trials = _evaluate_exponents(
            source_stats,
            transform(sequence(lit(1), lit(steps)), lambda n: low + n * width),
            budget,
        )
        if not trials:
            return lit(0.0)
        best = trials[bisect_left(trials, True, hi=steps - 1, key=meets_constraints)]
        low = best.exponent - width
    if best.epochs > recipe.max_epochs and not math.isclose(
        best.epochs, recipe.max_epochs
    ):
        raise ValueError(
            f"{budget} tokens need {best.epochs:.2f} epochs, but only {recipe.max_epochs} are allowed"
        )
    return F.pow("size", best.exponent) / best.normaliser


def _evaluate_exponents(
    source_stats: DataFrame, exponents: Column, budget: int
) -> list[Row]:
    """Return the weights' `entropy` and the maximum `epochs` of any source for each exponent, in ascending order."""
    raw_weight = F.pow("size", "exponent")
    normaliser = F.sum(raw_weight)
    trials = source_stats.withColumn("exponent", explode(exponents)).groupBy("exponent")
    metrics = trials.agg(
        count("*").alias("sources"),
        normaliser.alias("normaliser"),
        (log(normaliser) - F.sum(raw_weight * log(raw_weight)) / normaliser).alias(
            "entropy"
        ),
        (budget * F.max(raw_weight / col("size")) / normaliser).alias("epochs"),
    )
    return sorted(metrics.collect())


def _build_sampling_plan(
    doc_sizes: DataFrame, weight: Column, budget: int, seed: int
) -> DataFrame:
    """Return one row per sampled block and epoch, with `last_draw` as the inclusive hash cutoff."""
    blocks = (
        doc_sizes.groupBy("source", "block")
        .agg(F.sum("tokens").alias("block_size"))
        .withColumn("size", F.sum("block_size").over(Window.partitionBy("source")))
        .withColumns({"weight": weight, "quota": F.round(weight * budget).cast("long")})
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("quota div size").cast("int")))
        )
    )
    permutation_window = Window.partitionBy("source").orderBy(
        "epoch", xxhash64(lit(seed), "epoch", "block"), "block"
    )
    sampled_blocks = (
        blocks.withColumn(
            "before", F.sum("block_size").over(permutation_window) - col("block_size")
        )
        .withColumn("taken", least("block_size", col("quota") - col("before")))
        .filter("taken > 0")
    )
    plan_cols = ["source", "block", "epoch", "weight", "quota", "before", "taken"]
    full_blocks = sampled_blocks.filter("taken = block_size").select(
        *plan_cols, lit(MAX_SAMPLE_HASH).alias("last_draw")
    )
    partial_blocks = (
        _join_blocks(doc_sizes, sampled_blocks.filter("taken < block_size"))
        .groupBy(*plan_cols, "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "spent", F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
        )
        .filter("spent - tokens / 2 <= taken")
        .groupBy(*plan_cols)
        .agg(F.max("draw").alias("last_draw"))
    )
    return full_blocks.unionByName(partial_blocks)


def _join_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join on source (null-safe) and block. Including the block in the join key avoids skew from a dominant source."""
    blocks = blocks.withColumnsRenamed({"source": "of_source", "block": "of_block"})
    return df.join(blocks, expr("source <=> of_source and block = of_block")).drop(
        "of_source", "of_block"
    )

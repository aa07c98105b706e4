"""Format chat logs as training text using only built-in Spark expressions.

Many services log the whole conversation again after every reply, which overrepresents early turns in training.
To deduplicate these snapshots, each turn gets a rolling hash of the conversation prefix. A conversation whose final
hash matches a proper prefix of another is dropped, and the rest are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    length,
    lit,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from ledgerspark.operators.sequence import SkewAwareWindow
from ledgerspark.operators.skew import salted_join
from ledgerspark.scratch import ScratchDir, materialize

UNKNOWN_ROLE = "unknown"
# The rolling hash is a pair of independent sums of 64-bit hashes.
HASH_COLUMNS = ("left_hash", "right_hash")
TURN_ORDER = ("turn", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_chats(
    logs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Render the conversations in `logs` (conv_id, turn, role, text) that are not a prefix of a longer conversation.

    Returns `conv_id`, `part`, `n_turns`, the rendered `text`, and `loss_spans`: the [`start`, `end`) character range of
    each `trained_role` turn's text and closing token. Text is never altered or truncated, so `has_marks` flags content
    that contains the template's special tokens. Duplicate conversations keep the smallest `conv_id`, and `copies`
    holds their count. Conversations are split into parts of at most `turns_per_part` turns to limit row size.

    Conversations are compared by their ordered roles and texts, not by turn number. Null roles become "unknown", null
    texts become empty, null turns sort last, and rows with a null `conv_id` are dropped. Duplicate rows count once;
    distinct rows with the same turn number are all kept, ordered by hash. Other columns are ignored, and empty input
    produces an empty result.
    """
    conversation_window = SkewAwareWindow(
        _deduplicate_turns(logs), "conv_id", TURN_ORDER
    )
    turns = conversation_window.with_running_totals({"position": lit(1)})
    retained_turns = salted_join(
        turns,
        _find_maximal_conversations(turns),
        conversation_window.hot,
        spread_by=col("position"),
    )
    return _render_conversations(
        retained_turns.withColumn(
            "part", floor((col("position") - 1) / turns_per_part)
        ),
        template,
    )


def _deduplicate_turns(logs: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    text = coalesce(col("text").cast("string"), lit(""))
    digest = unhex(md5(concat(md5(role), text)))
    turns = logs.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )
    turns = turns.dropna(subset="conv_id").withColumn("identity", struct(*TURN_ORDER))
    # Unlike `distinct`, comparing adjacent rows lets downstream steps reuse the same shuffle.
    lagged_turns = SkewAwareWindow(turns, "conv_id", TURN_ORDER).with_previous(
        "identity", "previous"
    )
    return lagged_turns.filter("not identity <=> previous").drop("identity", "previous")


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return `conv_id` and `copies` for the conversations to keep, shuffling hashes rather than text."""
    hash_terms = {
        name: xxhash64(lit(name), "position", "digest").cast("decimal(20,0)")
        for name in HASH_COLUMNS
    }
    with ScratchDir(turns.sparkSession) as scratch:
        digests = scratch.save(turns.select("conv_id", "position", "digest"))
        rolling_hashes = SkewAwareWindow(
            digests, "conv_id", ["position"], scratch
        ).with_running_totals(hash_terms)
        prefix_hashes = rolling_hashes.select(
            *((col(name) - term).alias(name) for name, term in hash_terms.items())
        ).distinct()
        full_hashes = digests.groupBy("conv_id").agg(
            *(F.sum(term).alias(name) for name, term in hash_terms.items())
        )
        deduplicated = full_hashes.groupBy(*HASH_COLUMNS).agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("copies")
        )
        return materialize(
            deduplicated.join(prefix_hashes, list(HASH_COLUMNS), "left_anti").drop(
                *HASH_COLUMNS
            )
        )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    opening = lit(template.opening)
    closing = lit(template.closing)
    newline = lit("\n")
    content = concat("role", newline, "text")
    rendered = concat(opening, content, closing, newline)
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = turns.withColumn(
        "end", F.sum(length(rendered)).over(running_window) - 1
    )
    span = struct(
        (col("end") - length("text") - len(template.closing)).alias("start"), "end"
    )
    sorted_turns = array_sort(
        collect_list(struct("position", rendered.alias("rendered")))
    )
    return turns_with_offsets.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["rendered"], "").alias("text"),
        array_sort(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("loss_spans"),
        bool_or(content.contains(opening) | content.contains(closing)).alias(
            "has_marks"
        ),
        F.min("copies").alias("copies"),
    )

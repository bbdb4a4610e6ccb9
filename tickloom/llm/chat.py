"""Turning conversations into training examples, with built-in functions only.

A turn is written as `### role: text</turn>` and a line feed. Control strings inside a role or text
are replaced by backslash codes, so they occur in an example only where the template put them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_lookup

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# The backslash comes first, so that afterwards every backslash starts a code.
_TEXT_ESCAPES = {"\\": "\\b", "###": "\\h", "</turn>": "\\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": "\\c"}


def expand_assistant_turns(
    turns: DataFrame, keep_unanswered: bool = False, turns_per_task: int = 256
) -> DataFrame:
    """One example per assistant turn of (conv_id, turn, role, text): all turns up to that reply.

    Returns conv_id, n_turns, text, loss_start, loss_length and is_whole (the example holds its
    entire conversation). Only the last reply's text is trainable: `loss_length` code points from
    the zero-based `loss_start`. With `keep_unanswered`, a conversation that does not end in a
    reply gets a last example that holds all of it and has nothing to train on.

    The output grows with the square of a conversation's length, so the examples of a long one
    are shared out, one task for every `turns_per_task` turns.

    Rows are ordered by turn, nulls last, then by role and text; repeated rows are turns of their
    own. A null role or text counts as empty, and rows with a null conv_id form one conversation.
    Other columns are ignored, and an empty table gives no rows.
    """
    filled = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    laned = _salt_long_conversations(
        turns.select("conv_id", "turn", *filled), turns_per_task
    )

    role = _escape(F.col("role"), _ROLE_ESCAPES)
    rendered = F.concat(
        F.lit(TURN_START), role, F.lit(ROLE_END), "body", F.lit(TURN_END)
    )
    order = Window.partitionBy("conv_id", "lane").orderBy(
        F.asc_nulls_last("turn"), "role", "body"
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        laned.withColumn("body", _escape(F.col("text"), _TEXT_ESCAPES))
        .withColumn("width", F.length(rendered))
        .withColumns(
            {"n_turns": F.row_number().over(order), "end": F.sum("width").over(so_far)}
        )
    )

    reply_length = F.when(F.col("role") == "assistant", F.length("body")).alias(
        "reply_length"
    )
    mine = F.col("n_turns") % F.col("lanes") == F.col("lane")
    in_order = F.sort_array(
        F.collect_list(F.struct("n_turns", rendered.alias("rendered")))
    )
    transcripts = placed.groupBy("conv_id", "lane").agg(
        F.array_join(in_order["rendered"], "").alias("transcript"),
        F.collect_list(F.when(mine, F.struct("n_turns", "end", reply_length))).alias(
            "ends"
        ),
        F.count("*").alias("all_turns"),
    )

    is_whole = F.col("n_turns") == F.col("all_turns")
    loss_length = F.coalesce("reply_length", F.lit(0)).cast("long")
    return (
        transcripts.select("conv_id", "transcript", "all_turns", F.inline("ends"))
        .where(F.isnotnull("reply_length") | (is_whole & F.lit(keep_unanswered)))
        .select(
            "conv_id",
            F.col("n_turns").cast("long"),
            F.left("transcript", F.col("end").cast("int")).alias("text"),
            (F.col("end") - len(TURN_END) - loss_length).alias("loss_start"),
            loss_length.alias("loss_length"),
            is_whole.alias("is_whole"),
        )
    )


def parse_turns(text: Column) -> Column:
    """The original (role, text) pairs of an example's text."""

    def parse(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        body = _unescape(parts[1], _TEXT_ESCAPES)
        return F.struct(role.alias("role"), body.alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse)


def trainable_text() -> Column:
    """The original text under the loss mask of an example."""
    start, length = (F.col(name).cast("int") for name in ("loss_start", "loss_length"))
    return _unescape(F.substr("text", start + 1, length), _TEXT_ESCAPES)


def _salt_long_conversations(turns: DataFrame, turns_per_task: int) -> DataFrame:
    """Repeat a long conversation once for each `lane` of the `lanes` that share its examples."""
    long = turns.groupBy("conv_id").count().where(F.col("count") > turns_per_task)
    lanes = F.coalesce(F.ceil(F.col("count") / turns_per_task), F.lit(1))
    return (
        join_lookup(turns, long, ["conv_id"], "left", key_rows="count")
        # Roles usually alternate, which would leave half of an even number of lanes idle.
        .withColumn("lanes", lanes.bitwiseOR(1)).withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
    )


def _escape(text: Column, codes: Mapping[str, str]) -> Column:
    for control, code in codes.items():
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def _unescape(text: Column, codes: Mapping[str, str]) -> Column:
    for control, code in reversed(codes.items()):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text

"""Dialogues as training text, once from each participant's point of view.

For every participant the dialogue is written with that speaker as the
assistant, whose words are learned, and all others as named users, whose words
are masked.  System turns stay what they are and are never learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
NOBODY = "unknown"
OPEN, CLOSE, END = "<|", "|>", "<|end|>"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a marker; NULL reads as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit("< |"))


def _render(turns: Column, assistant: Column) -> Column:
    """The text, and the [start, end) character ranges that are learned."""
    def add(state: Column, turn: Column) -> Column:
        own = turn["speaker"] == assistant
        head = F.concat(F.lit(OPEN), F.when(own, F.lit("assistant")).when(
            turn["speaker"] == SYSTEM, F.lit(SYSTEM)).otherwise(
            F.concat(F.lit("user "), _plain(turn["speaker"]))), F.lit(CLOSE + "\n"))
        body = F.concat(_plain(turn["text"]), F.lit(END))
        start = state["length"] + F.length(head)
        end = start + F.length(body)
        return F.struct(
            (end + 1).alias("length"),
            F.concat(state["pieces"], F.array(F.concat(head, body, F.lit("\n")))).alias("pieces"),
            F.concat(state["learned"], F.when(own, F.array(
                F.struct(start.alias("start"), end.alias("end")))).otherwise(
                F.array().cast("array<struct<start:int,end:int>>"))).alias("learned"))

    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<string>").alias("pieces"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("learned"))
    return F.aggregate(turns, start, add, lambda state: F.struct(
        F.array_join(state["pieces"], "").alias("text"), state["learned"].alias("learned")))


def perspectives(turns: DataFrame, speaker: str = "role", turns_per_part: int | None = None) -> DataFrame:
    """Render dialogues of (conv_id, turn, text, and the speaker's column).

    Returns conv_id, assistant (the speaker who is learned), part, text and
    learned: the ranges of ``text`` that count for the loss.  A dialogue is one
    text (part 0), written once for each participant; with ``turns_per_part`` it
    is cut into parts 0, 1, ... of so many turn numbers.  Turns stand in the order of their
    number, NULL first.  A turn that is repeated exactly counts once; different
    turns with one number all stay, by speaker and text.  A NULL speaker is
    called ``unknown`` and a NULL text is an empty turn.  Nothing tells which
    turns without conv_id belong together, so each is a dialogue by itself,
    however many there are.  A dialogue of system turns alone has no
    participant and gives no row.
    """
    named = turns.select("conv_id", "turn", F.coalesce(speaker, F.lit(NOBODY)).alias("speaker"), "text")
    named = named.withColumn("alone", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "speaker", "text")))
    part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(0)
    part = F.coalesce(part.cast("long"), F.lit(0)).alias("part")
    parts = named.groupBy("conv_id", "alone", part).agg(
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = (named.filter(F.col("speaker") != SYSTEM)
                .select(F.col("conv_id").alias("_conv"), F.col("alone").alias("_alone"),
                        F.col("speaker").alias("assistant")).distinct())
    return (parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))
                       & F.col("alone").eqNullSafe(F.col("_alone")))
            .withColumn("out", _render(F.col("turns"), F.col("assistant")))
            .select("conv_id", "assistant", "part", "out.*"))

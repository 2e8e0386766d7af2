"""Chat training texts from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 1_000  # longer conversations are rendered in parts of so many turn numbers
SYSTEM = "system"


def _segment(text: Column, train: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(train).alias("train"))


def _render(turn: Column, speaker: Column) -> Column:
    """The segments of one turn as ``speaker`` sees it; only what the speaker says is trained."""
    says = F.concat(turn["text"], F.lit("<|end|>\n"))
    name = F.when(turn["role"].isNotNull(), F.concat(turn["role"], F.lit(": "))).otherwise(F.lit(""))
    return (F.when(turn["role"] == SYSTEM, F.array(_segment(F.concat(F.lit("<|system|>"), says), False)))
            .when(turn["role"] == speaker, F.array(_segment(F.lit("<|assistant|>"), False), _segment(says, True)))
            .otherwise(F.array(_segment(F.concat(F.lit("<|user|>"), name, says), False))))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation once for every participant, with that participant as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``.  Returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, the
    rendered ``text`` and its ``mask``: runs of characters in order, each with
    its length and whether it is trained.  The speaker's turns become
    assistant turns, those of others user turns that begin with their name;
    system turns stay what they are and have no point of view of their own.

    A conversation is one part unless its turn numbers pass ``part_turns``:
    then each part holds so many of them, so that no row or task has to hold a
    conversation of any length.

    Turns follow their number; those with the same number follow role and
    text, and repeated rows are rendered repeatedly.  A NULL text is empty, a
    NULL role an unnamed user without a point of view, a NULL turn number
    comes first.  Rows with a NULL ``conv_id`` belong to no conversation and
    are left out, and so are conversations without any named participant.
    Other columns are ignored; an empty table gives an empty result.
    """
    part = F.floor(F.coalesce("turn", F.lit(0)) / part_turns).alias("part")
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", part, "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    parts = rows.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = rows.filter(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    seen = parts.join(speakers, "conv_id").withColumn(
        "segments", F.flatten(F.transform("turns", lambda turn: _render(turn, F.col("speaker")))))
    mask = F.transform("segments", lambda s: F.struct(F.length(s["text"]).alias("chars"), s["train"].alias("train")))
    return seen.select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
                       F.array_join("segments.text", "").alias("text"), mask.alias("mask"))

"""Multi-party dialogues as training examples from every speaker's point of view.

A dialogue gives one example per participant.  In it that speaker is the
assistant, every other speaker is a user with their name, and the training mask
covers exactly what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BREAK, CLOSE = "<|", "|>\n", "<|end|>\n"


def _header(turn: Column, speaker: Column) -> Column:
    role = (
        F.when(turn["speaker"] == speaker, F.lit("assistant"))
        .when(turn["system"], F.lit("system"))
        .otherwise(F.concat(F.lit("user name="), F.coalesce(turn["speaker"], F.lit("unknown"))))
    )
    return F.concat(F.lit(OPEN), role, F.lit(BREAK))


def _safe(text: Column) -> Column:
    """Text that cannot be taken for a turn marker: a space parts the marker's signs."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "speaker",
    text_col: str = "text",
    system: str = "system",
    turns_per_part: int = 512,
) -> DataFrame:
    """``conversation, part, perspective, text, n_turns, mask`` for every participant.

    ``text`` is the dialogue in turn order, each turn headed by its role.  ``mask``
    lists the ranges of characters (``start``, and ``end`` after the last) to train
    on: the perspective speaker's words with their end marker.  The ``system``
    speaker keeps its role and is no participant.

    A dialogue is rendered in parts of ``turns_per_part`` turn numbers, so one of any
    length stays within a task's memory.  Every participant gets every part, with an
    empty mask where they are silent.  Turns without a speaker are shown as user
    ``unknown`` and give no perspective; null texts are shown as empty turns; turns
    without a number come first.  Repeated turns are all kept, ordered by speaker
    and text.  Rows without a conversation are left out, other columns ignored.
    Turn markers within texts are broken up.
    """
    name = F.regexp_replace(_safe(F.col(speaker_col)), r"[\r\n]+", " ")
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        name.alias("name"),
        F.col(speaker_col).isNull().alias("nobody"),
        _safe(F.col(text_col)).alias("text"),
    )
    part = F.coalesce(F.floor(F.col(turn_col) / turns_per_part), F.lit(0)).cast("long")
    known = turns.where(F.col(conversation_col).isNotNull())
    conversation = F.col(conversation_col).alias("conversation")
    dialogues = (
        known.groupBy(conversation, part.alias("part"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn(
            "turns",
            F.transform(
                "turns",
                lambda t: F.struct(
                    F.when(~t["nobody"], t["name"]).alias("speaker"),
                    (~t["nobody"] & (t["name"] == system)).alias("system"),
                    t["text"].alias("text"),
                ),
            ),
        )
    )
    speakers = known.where(F.col(speaker_col).isNotNull() & (name != system)).select(conversation, name.alias("perspective")).distinct()
    # Pairing the narrow keys first keeps the parts of a long dialogue in separate tasks.
    pairs = known.select(conversation, part.alias("part")).distinct().join(speakers, "conversation")
    views = dialogues.join(pairs, ["conversation", "part"])
    said = F.transform("turns", lambda t: F.concat(_header(t, F.col("perspective")), t["text"], F.lit(CLOSE)))
    # Walk over the turns once, carrying the place reached and the ranges found.
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("mask"))

    def step(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(_header(t, F.col("perspective")))
        end = begin + F.length(t["text"]) + len(CLOSE)
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        mask = F.when(t["speaker"] == F.col("perspective"), F.concat(state["mask"], own)).otherwise(state["mask"])
        return F.struct(end.alias("at"), mask.alias("mask"))

    return views.select(
        F.col("conversation").alias(conversation_col),
        "part",
        "perspective",
        F.array_join(said, "").alias("text"),
        F.size("turns").alias("n_turns"),
        F.aggregate("turns", empty, step)["mask"].alias("mask"),
    )

r"""Dialogues seen from every participant.

For each participant of a conversation the dialogue is rendered with that speaker as the
assistant and all others as named users. Every turn keeps its place, its rendered text and
two masks in code points: where the text to learn from begins and ends. Only the assistant's
own words, with the mark that ends a turn, are learned from.

One row holds one turn of one view, so that a conversation of any length, even one that fills
most of the table, is never gathered in one place. Writing the rows sorted by conversation,
participant and turn gives whole dialogues in order.

Every row is a turn, also one that repeats another. A null role is the speaker ``unknown``, null
text is empty, and a row without a conversation is left out, as it has no dialogue. Turns
with the same number are ordered by speaker and text.

Only the rendering makes turns: a mark inside a text gets a backslash (``<\|im_end|>``), so nobody can
speak for others. White space, ``%`` and ``<`` in a speaker's name are percent-encoded in the header,
which keeps all names apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text without marks; each ``<|`` gets a backslash, also one that has some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def header_name(speaker: Column) -> Column:
    """The speaker's name in one word."""
    for char in "%< \t\n\r\x0b\x0c":
        speaker = F.replace(speaker, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return speaker


def _header(perspective: Column, speaker: Column) -> Column:
    """The assistant speaks without a name; the others are users under their own."""
    own = F.lit(f"{START}assistant\n")
    return F.when(perspective == speaker, own).otherwise(F.concat(F.lit(f"{START}user name="), header_name(speaker), F.lit("\n")))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", observers: tuple[str, ...] = ("system",)) -> DataFrame:
    """One row per conversation, participant and turn.

    Speakers in ``observers`` set the scene and take no perspective of their own. They are
    rendered under their own role in every view.
    """
    name = F.coalesce(F.col(speaker), F.lit(UNKNOWN))
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), name.alias("speaker"),
        escaped(F.coalesce(F.col(text), F.lit(""))).alias("content"))
    views = (said.where(~F.col("speaker").isin(*observers)) if observers else said).select(
        "conversation", F.col("speaker").alias("perspective")).distinct()
    scene = F.concat(F.lit(START), header_name(F.col("speaker")), F.lit("\n"))
    header = _header(F.col("perspective"), F.col("speaker"))
    if observers:
        header = F.when(F.col("speaker").isin(*observers), scene).otherwise(header)
    learned = F.col("speaker") == F.col("perspective")
    start = F.length("header")
    return (said.join(views, "conversation").withColumn("header", header).select(
        F.col("conversation").alias(conversation), "perspective", "turn", "speaker",
        F.concat("header", "content", F.lit(f"{END}\n")).alias("rendered"),
        F.when(learned, start).alias("learn_from"),
        F.when(learned, start + F.length("content") + len(END)).alias("learn_to")))

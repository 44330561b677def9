"""Conversations as single training texts, with the parts to learn from marked.

A block is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed.  Adjacent turns of one role share a block, their texts separated by
``<|im_sep|>``.  Inside texts and roles ``<|`` becomes ``<||``, so no text can
end its block or start another, and the original turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|nl|>"


def _escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as one row per conversation.

    Returns conv_id, formatted, and segments: consecutive pieces of the
    formatted text, each with a flag that says whether it is under the loss
    mask.  Only the texts of ``learn_role`` are.

    Null texts and roles count as empty, null turns come first, and rows with
    equal turns are ordered by role and text; repeated rows stay.  Rows without
    a conv_id form one conversation.  Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        after = F.get("turns", i + 1)["role"]
        role = F.replace(_escape(turn["role"]), F.lit("\n"), F.lit(LINE))
        opening = F.when(before == turn["role"], F.lit(SEPARATOR)).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        closing = F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("learn")),
                       F.struct(_escape(turn["text"]).alias("text"), (turn["role"] == learn_role).alias("learn")),
                       F.struct(closing.alias("text"), F.lit(False).alias("learn")))
    return (sorted_turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def parse_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = _unescape(F.replace(F.replace(head, F.lit(START), F.lit("")), F.lit(LINE), F.lit("\n")))
        body = block.substr(F.length(head) + 2, F.length(block))
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def read_back(conversations: DataFrame) -> DataFrame:
    """Turn count, digests and lengths of formatted conversations, read from the formatted text."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: _unescape(s["text"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (conversations.withColumn("turns", parse_turns(F.col("formatted"))).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))

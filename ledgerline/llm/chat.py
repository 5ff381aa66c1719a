"""Chat conversations as training examples, one for each assistant turn.

Every assistant turn becomes an example whose text is the conversation up to and including
that turn, of which only the reply is trained on. Turns are marked by control strings;
where a text or role holds one itself, a tilde behind its first character keeps it from
being read as one, and restore() takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>"
#: A control string of this or another common template, with any number of tildes behind its first character.
CONTROL = r"(<|\[)(~*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """The text with no control strings in it; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, "$1~$2$3")


def restore(text: Column) -> Column:
    """What escape() was given."""
    return F.regexp_replace(text, CONTROL.replace("(~*)", "~(~*)"), "$1$2$3")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn, and one for the turns after the last, with no reply to train on.

    turns has conv_id, turn, role and text; other columns are ignored. A row has conv_id, its
    number in the conversation, the text, where in it the reply starts (from 1, as substring
    counts) and its length (0 without a reply), and whether it is the conversation's last, whose
    text has all turns. Turns with equal numbers are ordered by role and text, nulls first;
    repeated rows are turns of their own; rows without a conv_id form one conversation.
    A conversation is one string at last, so it has to fit in a row.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), escape(F.col("text").cast("string"))
    marked = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"), role.alias("role"), text.alias("text"),
            F.concat(F.lit(TURN), escape(role), F.lit("\n"), text, F.lit(END + "\n")).alias("marked"),
        ).alias("turn"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn")
    placed = marked.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("place"),
            F.sum(F.char_length("turn.marked")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
            F.char_length("turn.text").alias("reply"),
            (F.col("turn.role") == ASSISTANT).alias("trained"),
            F.col("turn.marked").alias("marked"),
        ).alias("turn"),
    )
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id",
        F.concat_ws("", "turns.marked").alias("whole"),
        F.size("turns").alias("n"),
        F.filter(
            F.transform("turns", lambda t: F.struct(t["place"].alias("place"), t["end"].alias("end"), t["reply"].alias("reply"), t["trained"].alias("trained"))),
            lambda t: t["trained"] | (t["place"] == F.size("turns")),
        ).alias("examples"),
    )
    example = whole.select("conv_id", "whole", "n", F.posexplode("examples").alias("number", "at"))
    after_reply = len(END) + 1
    return example.select(
        "conv_id",
        F.col("number").cast("long").alias("example"),
        F.substring("whole", F.lit(1), F.col("at.end").cast("int")).alias("text"),
        F.when(F.col("at.trained"), F.col("at.end") - after_reply - F.col("at.reply") + 1).otherwise(1).cast("long").alias("loss_start"),
        F.when(F.col("at.trained"), F.col("at.reply")).otherwise(0).cast("long").alias("loss_length"),
        (F.col("at.place") == F.col("n")).alias("last"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its trained replies as the examples hold them."""
    reply = restore(F.substring("text", F.col("loss_start").cast("int"), F.col("loss_length").cast("int")))
    read = (
        reply_examples(turns)
        .select("conv_id", "example", F.when(F.col("last"), F.col("text")).alias("whole"), reply.alias("reply"))
        .groupBy("conv_id")
        .agg(F.max("whole").alias("whole"), F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"))
    )
    turns_text = restore(F.replace(F.replace("whole", F.lit(TURN), F.lit("")), F.lit(END + "\n"), F.lit("\n")))
    replies = F.concat_ws("", "replies.reply")
    without = F.replace("whole", F.lit(TURN), F.lit(""))
    return read.select(
        "conv_id",
        ((F.char_length("whole") - F.char_length(without)) / len(TURN)).cast("long").alias("n_turns"),
        F.sha2(turns_text.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("whole").cast("long").alias("formatted_chars"),
    )

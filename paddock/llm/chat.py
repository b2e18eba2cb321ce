"""Training examples from conversations: one per assistant reply, with all earlier turns as context.

A conversation's turns are written with control strings around role and text.
Every assistant turn gives one example: the turns up to and with it, of which
only that reply's text is trainable. Control strings inside roles and texts
are escaped with a backslash, so examples can be read back exactly. Everything
is a column expression on one row per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<s>"
TEXT_START = "[INST]"
TURN_END = "[/INST]</s>\n"
TRAINED_ROLE = "assistant"
# Any of the strings <s>, </s>, [INST] and [/INST], split after its first character.
_CONTROL = r"([<\[])(/?(?:s>|INST\]))"


def escape(text: str | Column) -> Column:
    """Break control strings by a backslash after their first character; null becomes empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples.

    Takes ``conv_id, turn, role, text``; equal turn numbers are ordered by role
    and text, null first, and repeated rows are turns of their own. Returns
    ``conv_id``, ``example`` (number of its last turn, from 1), ``text``, and
    ``train_start`` and ``train_end``: the code points of the trainable reply,
    end exclusive. Turns after the last reply give one more example without a
    trainable part (both ends 0), so that no turn is lost. Other columns are
    ignored.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = ordered.select(
        "conv_id", "turns",
        F.transform("turns", lambda t: F.concat(
            F.lit(TURN_START), escape(t["role"]), F.lit(TEXT_START), escape(t["text"]), F.lit(TURN_END))).alias("parts"))
    numbers = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        F.element_at("turns", i)["role"].eqNullSafe(F.lit(TRAINED_ROLE)) | (i == F.size("turns"))))
    examples = written.select("conv_id", "turns", "parts", F.explode(numbers).alias("example"))
    last = F.element_at("turns", F.col("example"))
    trained = last["role"].eqNullSafe(F.lit(TRAINED_ROLE))
    end = F.length("text") - len(TURN_END)
    return (examples.withColumn("reply", F.when(trained, F.length(escape(last["text"]))))
            .withColumn("text", F.array_join(F.slice("parts", F.lit(1), F.col("example")), ""))
            .select("conv_id", "example", "text",
                    F.when(F.col("reply").isNotNull(), end - F.col("reply")).otherwise(0).alias("train_start"),
                    F.when(F.col("reply").isNotNull(), end).otherwise(0).alias("train_end")))


def _read_turn(part: Column) -> Column:
    """Role and text of a written turn without its end."""
    role = F.substring_index(part, TEXT_START, 1)
    text = F.substring(part, F.length(role) + len(TEXT_START) + 1, F.length(part))
    return F.struct(unescape(F.substring(role, len(TURN_START) + 1, F.length(role))).alias("role"),
                    unescape(text).alias("text"))


def read_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples.

    Returns ``conv_id``, ``turns`` (array of role and text), ``trained`` (the
    texts under the loss masks, in order) and ``formatted_chars`` (code points
    of all examples).
    """
    reply = F.expr("substring(text, train_start + 1, train_end - train_start)")
    gathered = (examples.select("conv_id", "example", "text", (F.col("train_end") > 0).alias("trains"),
                                unescape(reply).alias("reply"))
                .groupBy("conv_id").agg(
                    F.max(F.struct("example", "text"))["text"].alias("longest"),
                    F.sort_array(F.collect_list(F.when(F.col("trains"), F.struct("example", "reply")))).alias("replies"),
                    F.sum(F.length("text")).cast("long").alias("formatted_chars")))
    end = TURN_END.replace("[", r"\[").replace("]", r"\]")
    turns = F.transform(F.filter(F.split("longest", end), lambda part: part != ""), _read_turn)
    return gathered.select("conv_id", turns.alias("turns"), F.col("replies.reply").alias("trained"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the examples back and digest what they hold.

    Returns per conversation ``n_turns``, ``turns_sha256`` (role, line feed,
    text and line feed of every turn), ``loss_chars`` and ``loss_sha256`` (all
    trainable text), and ``formatted_chars``.
    """
    read = read_examples(format_examples(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length(trained).cast("long").alias("loss_chars"),
                       F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")

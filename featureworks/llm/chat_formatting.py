"""Prefix-target chat examples: one training example per assistant turn.

Each example holds all turns up to and including one assistant reply, and only
that reply is trainable.  Everything runs as built-in column functions.

Template: every turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings inside roles and texts (these marks and those of other common chat
templates) are escaped by one backslash after their first character, on top
of any already there, so parsing an example gives back the exact turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# What makes a control string after its first character: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>
_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Break up control strings in ``text``; ``unescape`` restores it exactly."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2")


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """Expand ``turns`` (conv_id, turn, role, text) into prefix-target examples.

    Returns conv_id, example (from 0, in turn order), text (the formatted
    turns), loss_start and loss_chars (the trainable reply's place in ``text``,
    in characters from 0, escaped as in ``text``) and whole (the example holds
    the entire conversation).  If a conversation does not end with an assistant
    reply, its last example holds all turns and trains on nothing, so no turn
    is lost.

    Null roles and texts count as empty.  Turns with equal numbers are ordered
    by role, then text; repeated rows stay repeated turns; a null conv_id is one
    conversation.  Other columns are ignored.  A conversation becomes one text,
    so it must fit a row (2 GB).
    """
    body = escape(F.coalesce("text", F.lit("")))
    role = F.coalesce("role", F.lit(""))
    rendered = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            role.alias("role"),
            F.coalesce("text", F.lit("")).alias("raw"),
            F.concat(F.lit(START), escape(role), F.lit(SEPARATOR), body, F.lit(END)).alias("text"),
            F.length(body).alias("chars"),
        ).alias("turn"),
    )
    conversations = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    numbered = conversations.select(
        "conv_id",
        "turns",
        F.filter(
            F.sequence(F.lit(1), F.size("turns")),
            lambda i: (F.element_at("turns", i)["role"] == TRAINED_ROLE) | (i == F.size("turns")),
        ).alias("ends"),
    )
    last = F.element_at("turns", F.col("end"))
    examples = numbered.select("conv_id", "turns", F.posexplode("ends").alias("example", "end")).select(
        "conv_id",
        "example",
        F.array_join(F.slice(F.col("turns.text"), F.lit(1), F.col("end")), "").alias("text"),
        F.when(last["role"] == TRAINED_ROLE, last["chars"]).otherwise(0).alias("loss_chars"),
        (F.col("end") == F.size("turns")).alias("whole"),
    )
    return examples.select(
        "conv_id",
        "example",
        "text",
        (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"),
        "loss_chars",
        "whole",
    )


def parse_turns(text: Column) -> Column:
    """The (role, text) structs that a formatted example holds."""
    parts = F.split(text, r"<\|im_end\|>")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring_index(F.substring_index(part, SEPARATOR, 1), START, -1)).alias("role"),
            unescape(F.substring_index(part, SEPARATOR, -1)).alias("text"),
        ),
    )


def trained_text(example: DataFrame) -> Column:
    """The text under the loss mask of each row of ``prefix_target_examples``, unescaped."""
    return unescape(F.substring(example["text"], example["loss_start"] + 1, example["loss_chars"]))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: turn count, trainable characters and SHA-256 digests.

    turns_sha256 covers role, newline, text, newline of every turn;
    loss_sha256 covers all trainable texts in order.  Both are read back from
    the formatted examples, so they match the input only if nothing was lost.
    """
    turns = parse_turns(F.col("text"))
    read = examples.select(
        "conv_id",
        F.struct("example", trained_text(examples).alias("text")).alias("trained"),
        F.when(F.col("whole"), turns).alias("turns"),
        F.length("text").alias("chars"),
    )
    flat = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digests = read.select(
        "conv_id", "trained", "chars",
        F.size("turns").alias("n_turns"),
        F.when(F.col("turns").isNotNull(), F.sha2(F.array_join(flat, "").cast("binary"), 256)).alias("sha256"),
    )
    grouped = digests.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return grouped.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )

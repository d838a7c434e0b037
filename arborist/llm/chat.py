"""Chat conversations as training examples, one for every assistant reply.

A turn is written as [INST]role[/INST]text</s>. Every assistant turn gives an
example of its own: all turns before it are context and only its text is
trainable. Control strings inside roles and texts get a backslash after their
first character (one more if they have some), which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: <s>, </s>, [INST] or [/INST] with any number of backslashes after the first character.
CONTROL = r"([<\[])(\\*/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"
TURN_END = "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def _header(role: Column) -> Column:
    return F.concat(F.lit("[INST]"), role, F.lit("[/INST]"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples: (conv_id, example, formatted, loss_start, loss_length).

    `turns` has conv_id, turn, role and text. `loss_start` counts characters of
    `formatted` from 0; the loss covers `loss_length` of them. Turns after the
    last reply, or a conversation without one, come as a last example with a
    null `loss_start`, so no turn is lost. Null roles and texts count as empty,
    null turns come first, equal turn numbers go by role and text, and repeated
    rows are turns of their own. Other columns are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            )
        ).alias("turns")
    )
    written = ordered.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"), _header(escape(t["role"])).alias("header"), escape(t["text"]).alias("text")
            ),
        ).alias("turns"),
    )
    examples = written.select("conv_id", "turns", F.posexplode("turns").alias("example", "own")).where(
        F.col("own.reply") | (F.col("example") == F.size("turns") - 1)
    )
    before = F.transform(
        F.slice("turns", F.lit(1), F.col("example")), lambda t: F.concat(t["header"], t["text"], F.lit(TURN_END))
    )
    context = F.concat(F.array_join(before, ""), F.col("own.header"))
    return examples.select("conv_id", "example", "own", context.alias("context")).select(
        "conv_id",
        "example",
        F.concat("context", "own.text", F.lit(TURN_END)).alias("formatted"),
        F.when(F.col("own.reply"), F.length("context")).alias("loss_start"),
        F.when(F.col("own.reply"), F.length("own.text")).otherwise(0).alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    # Every turn ends in TURN_END, so the last part of the split is empty.
    parts = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring_index(F.substr(part, F.lit(7)), "[/INST]", 1)).alias("role"),
            unescape(F.substr(part, F.instr(part, "[/INST]") + 7)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read all examples back and digest what they hold of each conversation."""
    examples = reply_examples(turns).withColumn(
        "loss_text",
        F.when(
            F.col("loss_start").isNotNull(),
            unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length"))),
        ),
    )
    read = examples.groupBy("conv_id").agg(
        read_turns(F.max_by("formatted", "example")).alias("turns"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("example", "loss_text"))), lambda e: e["loss_text"]), ""
        ).alias("loss_text"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )

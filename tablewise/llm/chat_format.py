r"""Chat turns as training text with a loss mask, built from Spark expressions only.

A conversation becomes `<s>role<r>text</s>` for each run of turns by the same role; `<t>` stands
between the turns of a run. A text that holds one of these marks, or an instruction mark of common
chat models, gets a backslash behind the mark's first character (`<\s>`), and one more if it had
some already. So no text can end its turn early, and all texts can be read back exactly.

The text comes in segments that say whether a model should learn to write them. Only the texts of
assistant turns are learned, not the marks around them.

Turns are sorted by number, role and text, and repeated rows are turns of their own. A null role or
text counts as an empty one, a null turn number comes first, and rows without a conversation id
form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_MARK = r"((?:/?s|r|t)>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, r"$1$2$3")


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Per conv_id the `formatted` text and its `segments` (text, learned), which add up to it."""
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        begin = F.concat(F.lit("<s>"), escape(turn["role"]), F.lit("<r>"))
        no = F.lit(False)
        return F.array(
            _segment(F.when(before == turn["role"], "<t>").otherwise(begin), no),
            _segment(escape(turn["text"]), turn["role"] == LEARNED_ROLE),
            _segment(F.when(after == turn["role"], "").otherwise("</s>"), no),
        )

    built = chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return built.withColumn("formatted", F.concat_ws("", F.col("segments.text")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""

    def turns_of(run: Column) -> Column:
        parts = F.split(run, "<r>")
        role = unescape(F.substring(parts[0], F.lit(4), F.length(parts[0])))
        return F.transform(
            F.split(parts[1], "<t>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    runs = F.filter(F.split(formatted, "</s>"), lambda run: run != "")
    return F.flatten(F.transform(runs, turns_of))


def learned_text(segments: Column) -> Column:
    """All text that a model learns to write, without the marks and as it was before escaping."""
    learned = F.filter(segments, lambda segment: segment["learned"])
    return F.concat_ws("", F.transform(learned, lambda segment: unescape(segment["text"])))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what its formatted text and loss mask hold."""
    chats = format_chats(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    listed = F.concat_ws("", F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )

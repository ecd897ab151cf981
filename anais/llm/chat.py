"""Conversations as training text, in Spark expressions only.

The turns of a conversation are collected as structs and sorted. Neighbouring turns of one role are
merged into a block, and the blocks are joined into one text:

    <|turn|>user<|says|>first text<|next|>second text<|done|>

Control strings inside roles and texts, also those of other common templates, get
a backslash after their first character, and backslashes are doubled. So no text
can forge a turn, and ``read_chats`` gives back every turn as it was.

The loss mask lists the spans of the assistant's texts in the formatted text, as
start and length in characters, without any markers.

Defined results: a null text or role counts as empty. Rows with one turn number
stand in the order of role and text, and repeated rows stay. A null conversation
id is a conversation like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, NEXT, DONE = "<|turn|>", "<|says|>", "<|next|>", "<|done|>"
# The openings of our markers and of other templates' control strings.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>|/?SYS>>)"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text without any control string."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` got."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) from rows of (conv_id, turn, role, text)."""
    filled = [escape(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ("role", "text")]
    chats = (
        turns.select("conv_id", "turn", *filled)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )

    def merge(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(blocks) > 0) & F.coalesce(F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"], F.lit(False))
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer))).otherwise(
            F.concat(blocks, F.array(new))
        )

    none = F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)")
    merged = chats.select("conv_id", F.aggregate("turns", none, merge).alias("blocks"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def pieces(block: Column) -> Column:
        learned, off = block["role"] == LEARNED_ROLE, F.lit(False)
        texts = F.transform(
            block["texts"],
            lambda t, i: F.array(piece(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), off), piece(t, learned)),
        )
        head = piece(F.concat(F.lit(TURN), block["role"], F.lit(SAYS)), off)
        return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit(DONE), off)))

    laid = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    sized = laid.select("conv_id", "pieces", F.transform("pieces", lambda p: F.char_length(p["text"])).alias("sizes"))

    def span(p: Column, i: Column) -> Column:
        before = F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda a, b: a + b)
        return F.when(p["learned"], F.struct(before.alias("start"), F.get("sizes", i).alias("length")))

    return sized.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.array_compact(F.transform("pieces", span)).alias("loss"),
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """Add the turns (role, text) and the learned text, read from ``formatted`` and ``loss``."""

    def turns(block: Column) -> Column:
        role = F.substring_index(block, SAYS, 1)
        texts = F.substring_index(F.substring_index(block, SAYS, -1), DONE, 1)
        return F.transform(
            F.split(texts, r"<\|next\|>"), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text"))
        )

    blocks = F.filter(F.split("formatted", r"<\|turn\|>"), lambda b: b != "")
    under_mask = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select(
        "*", F.flatten(F.transform(blocks, turns)).alias("turns"), F.array_join(under_mask, "").alias("learned_text")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read: one row per conversation."""
    read = read_chats(format_chats(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

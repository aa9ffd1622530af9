"""Chat formatting: conversations become training texts with a loss mask.

Everything is array and string expressions over the sorted turns, and each
step is linear in the conversation's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|n|>"


def escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|``, so that no control string is left in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One training text per conversation, turns in order.

    Adjacent turns of one role share a block, ``NEXT`` between them. Returns
    the id, ``segments`` (pieces of the text, ``loss`` true on what an
    assistant said) and ``formatted``, the pieces joined. A null text or role
    is empty; equal turn numbers are ordered by role, then text; repeated rows
    stay; a null id is a conversation of its own.
    """
    row = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    talks = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]

    def pieces(turn: Column, i: Column) -> Column:
        name = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(BREAK))
        opening = F.when((i > 0) & (turn["role"] == F.coalesce(role(i - 1), F.lit(""))), F.lit(NEXT)).otherwise(
            F.concat(F.lit(START), name, F.lit("\n")))
        more = F.coalesce(turn["role"] == role(i + 1), F.lit(False))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(opening, F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == "assistant"),
            piece(F.when(more, "").otherwise(END + "\n"), F.lit(False)),
        )

    built = talks.select("id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return built.select(F.col("id").alias(id_col), "segments",
                        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        cut = F.instr(block, "\n")
        role = unescape(F.replace(F.substring(block, F.lit(1), cut - 1), F.lit(BREAK), F.lit("\n")))
        body = F.substring(block, cut + 1, F.length(block) - cut - len(END) - 1)
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back: turn count, digests of turns and loss text, lengths."""
    said = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = format_conversations(turns).select(
        "conv_id", "formatted", said.alias("said"), read_back(F.col("formatted")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

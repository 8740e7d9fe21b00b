"""Chat formatting with a loss mask, built from Spark expressions only.

The template writes a block per speaker::

    <|im_start|>role\\ntext<|im_end|>\\n

Adjacent turns of one role share a block, with ``<|im_sep|>`` between their
texts, so the turns can be read back exactly. Inside texts and roles every
``<|`` (with any number of backslashes between the two characters) gets one
more backslash, which :func:`unescape` takes away; so a text can hold any
control string without ending its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, ROLE_BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_br|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _literal(marker: str) -> str:
    return r"\Q" + marker + r"\E"


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, pieces``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``pieces`` is ``formatted`` cut into ``struct<text, in_loss>``; the pieces
    with ``in_loss`` are the assistant texts, each once and without markers.

    Turns are ordered by ``turn``, then role and text, with null turns first.
    Null roles and texts count as empty, a repeated row is a turn of its own,
    null ``conv_id`` is one conversation, and an empty table gives no rows.
    """
    turns = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ))).alias("turns")
    )

    def turn_pieces(turn: Column, i: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(ROLE_BREAK))
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != turn["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != turn["role"])
        marker = F.when(opens, F.concat(F.lit(START), role, F.lit("\n"))).otherwise(F.lit(SEPARATOR))
        return F.array(
            F.struct(marker.alias("text"), F.lit(False).alias("in_loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == TRAINED_ROLE).alias("in_loss")),
            F.struct(F.when(closes, F.lit(END + "\n")).otherwise(F.lit("")).alias("text"), F.lit(False).alias("in_loss")),
        )

    pieces = turns.select("conv_id", F.flatten(F.transform("turns", turn_pieces)).alias("pieces"))
    return pieces.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``."""
    blocks = F.slice(F.split(formatted, _literal(START), -1), F.lit(2), F.greatest(F.lit(1), F.length(formatted)))

    def block_turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(head) + 2, F.length(block) - F.length(head) - len(END) - 2)
        role = unescape(F.replace(head, F.lit(ROLE_BREAK), F.lit("\n")))
        return F.transform(
            F.split(body, _literal(SEPARATOR), -1),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, block_turns))


def trained_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the pieces."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["in_loss"]), lambda p: unescape(p["text"])), "")


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Digest of each formatted conversation, read back from the output.

    ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline per
    turn), ``loss_chars, loss_sha256`` (all text under the mask) and
    ``formatted_chars``; lengths are in code points.
    """
    read = format_conversations(rows).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("pieces")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )

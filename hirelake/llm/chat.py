"""Conversations as training text, with a checked round trip.

Template: each turn is ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. A control string inside a text would read as
a mark, so a rendered conversation is parsed again and its turns compared with
the source; where they differ, the conflicting content is escaped and the
comparison repeated. Only DataFrame functions are used.

Escaping adds one bar after the first bar of a control string (``<|im_end|>``
becomes ``<||im_end|>``); the parser takes one bar away again. In roles, line
breaks and percent signs are percent-encoded as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
MARK = r"im_(?:start|end)\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\|(\|*{MARK})", "<||$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\|\|(\|*{MARK})", "<|$1")


def escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def segments(turns: Column, trained_role: str) -> Column:
    """The rendered pieces of all turns with the loss mask: only texts of the
    trained role are learned. ``turns`` holds roles and texts as to be written,
    and whether the role is the trained one."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
        piece(t["text"], t["trained"]),
        piece(F.lit(END + "\n"), F.lit(False)))))


def join_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation. The grammar knows
    both control strings wherever they stand; a turn that does not end in its
    end mark and a line break has null role and text."""
    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, END, 1)
        role = F.substring_index(body, "\n", 1)
        whole = (F.concat(body, F.lit(END + "\n")) == piece) & F.contains(body, F.lit("\n"))
        text = F.substr(body, F.length(role) + 2)
        return F.struct(F.when(whole, unescape_role(role)).alias("role"),
                        F.when(whole, unescape(text)).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``
    (the same text in pieces, each with its loss flag).

    ``turns`` has ``conv_id, turn, role, text``; rows are taken by turn, ties
    by role and text, null turns first. Null roles and texts are empty,
    repeated rows stay repeated, other columns are ignored, and rows without a
    conversation id form one conversation. A conversation is one training text
    and so is held whole by one task. The job fails if a conversation cannot be
    read back identically."""
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    source = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                .alias("source"))

    def rendered(role, text) -> Column:
        written = F.transform("source", lambda t: F.struct(
            role(t["role"]).alias("role"), text(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained")))
        return segments(written, trained_role)

    plain = source.withColumn("segments", rendered(lambda r: r, lambda t: t)) \
        .withColumn("same", parse(join_text(F.col("segments"))) == F.col("source"))
    escaped = plain.withColumn("segments", F.when(F.col("same"), F.col("segments"))
                               .otherwise(rendered(escape_role, escape))) \
        .withColumn("formatted", join_text(F.col("segments")))
    checked = F.when(F.col("same") | (parse(F.col("formatted")) == F.col("source")), F.col("formatted")) \
        .otherwise(F.raise_error(F.lit("a conversation cannot be read back identically")))
    return escaped.select("conv_id", checked.alias("formatted"), "segments")


def read_back(formatted: DataFrame) -> DataFrame:
    """Figures of each conversation taken from its formatted text and mask:
    number of turns and digest of all turns, characters and digest of the text
    that is learned, and characters of the whole."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("turns", parse(F.col("formatted"))).withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

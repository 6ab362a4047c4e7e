"""Conversations as one text each, ready for training, and read back from it.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line feed. A text that holds
such a mark itself gets a backslash behind the ``<``, which reading back removes.

Content comes in typed parts. A visitor looks at each part by its type: text is
escaped and taken as it is; anything else, such as an image, a sound or a document,
leaves ``<attachment TYPE>`` in its place and is recorded with its reference and the
number of tokens that it will take. The first attachment recorded belongs to the
first such mark, and so on.

All of it is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens for each unit of an attachment's amount: pixels in patches of 28 by 28,
#: seconds, pages.
TOKENS = {"image": 1 / 784, "audio": 25.0, "document": 800.0}
#: What ``parts`` of a turn must be.
PARTS = "array<struct<type: string, text: string, ref: string, amount: double>>"

_MARK = r"(/?(?:turn|attachment))"
_END = "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without any mark of the template; :func:`unescaped` undoes it."""
    return F.regexp_replace(text, rf"<(\\*){_MARK}", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*){_MARK}", "<$1$2")


def text_part(text: Column) -> Column:
    """A turn's ``parts`` when it is nothing but a text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"),
                            F.lit(None).alias("amount"))).cast(PARTS)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _flat(part: Column) -> Column:
    return F.when(_is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<attachment "), F.url_encode(part["type"]), F.lit(">")))


def _attachment(part: Column) -> Column:
    rates = F.create_map(*(F.lit(v) for pair in TOKENS.items() for v in pair))
    tokens = F.ceil(part["amount"] * F.try_element_at(rates, part["type"]))
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"),
                    F.greatest(tokens, F.lit(1)).cast("long").alias("tokens"))


def format_chats(turns: DataFrame, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conversation with its formatted text, loss mask and attachments.

    ``turns`` has one row per turn: ``conv_id``, ``turn`` (its place), ``role`` and
    ``parts`` (see ``PARTS``). Returned are ``conv_id``; ``formatted``; ``loss``, the
    ``start`` (from 1) and ``length`` in characters of each text whose role is in
    ``learned``; and ``attachments`` with ``type``, ``ref`` and ``tokens``, at least 1,
    in order of their marks.

    Turns without a place come first; those with the same place follow by role and
    content, and a row that comes twice is two turns. NULL for a role, a text or
    ``parts`` counts as empty, a part without a type as text. Rows whose ``conv_id`` is
    NULL form one conversation. Texts are taken whole; a conversation must fit into one
    string. Without rows there is no conversation. Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    role = F.coalesce(F.col("role"), F.lit(""))
    order = [F.col("turn").asc_nulls_first(), "role", "body", "attached"]
    pieces = turns.select(
        "conv_id", "turn", role.alias("role"), F.array_join(F.transform(parts, _flat), "").alias("body"),
        F.transform(F.filter(parts, lambda p: ~_is_text(p)), _attachment).alias("attached"),
        F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">")).alias("head"))
    length = F.char_length("head") + F.char_length("body") + len(_END)
    chat = Window.partitionBy("conv_id").orderBy(*order)
    placed = pieces.select(
        "conv_id", F.row_number().over(chat).alias("place"), "head", "body", "attached",
        F.when(F.col("role").isin(*learned), F.struct(
            (F.sum(length).over(chat.rowsBetween(Window.unboundedPreceding, 0)) - len(_END)
             - F.char_length("body") + 1).cast("long").alias("start"),
            F.char_length("body").cast("long").alias("length"))).alias("span"))
    rows = F.array_sort(F.collect_list(F.struct("place", "head", "body", "attached", "span")))
    return placed.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id",
        F.array_join(F.transform("rows", lambda r: F.concat(r["head"], r["body"], F.lit(_END))), "")
        .alias("formatted"),
        F.filter(F.transform("rows", lambda r: r["span"]), lambda s: s.isNotNull()).alias("loss"),
        F.flatten(F.transform("rows", lambda r: r["attached"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of each turn of a formatted conversation, as they were.

    Marks of attachments stay in the text.
    """
    pieces = F.filter(F.split(formatted, _END), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substr(F.substring_index(p, ">", 1), F.lit(len("<turn ") + 1))).alias("role"),
        unescaped(F.substr(p, F.instr(p, ">") + 1)).alias("text")))


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order and as they were."""
    return F.transform(loss, lambda s: unescaped(
        F.substr(formatted, s["start"].cast("int"), s["length"].cast("int"))))

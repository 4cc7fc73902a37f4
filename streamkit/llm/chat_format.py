"""Conversations with typed parts as one training text each.

A turn's content is a list of parts: text, image, audio or document. A visitor for each
kind says what stands in the text for such a part and how many tokens a model's encoder
makes of it; attachments leave a placeholder, in order, and a record of what goes there.

The text uses ChatML marks. Strings in a turn that look like a mark get a backslash, and
``unescape`` takes it away again, so a turn can neither forge another nor lose a letter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = ("struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1_200


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _image_tokens(part: Column) -> Column:
    patches = [F.ceil(F.coalesce(part[side], F.lit(PATCH_PIXELS)) / PATCH_PIXELS) for side in ("width", "height")]
    return patches[0] * patches[1]


# For each kind of attachment, the tokens that its placeholder expands to.
VISITORS: dict[str, Callable[[Column], Column]] = {
    "image": _image_tokens,
    "audio": lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND),
    "document": lambda part: F.coalesce(part["pages"], F.lit(1)) * TOKENS_PER_PAGE,
}


def text_part(text: Column) -> Column:
    """A turn's content that is nothing but ``text``."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"),
            ("pages", "int"))))).cast(f"array<{PART}>")


def _visit(part: Column, place: Column, trained: Column) -> Column:
    """What stands in the text for ``part``: ``before, shown, loss, type, ref, tokens``."""
    kind = part["type"]
    shown, tokens = escape(F.coalesce(part["text"], F.lit(""))), F.lit(None)
    for name, count in VISITORS.items():
        shown = F.when(kind == name, F.lit(f"<|{name}|>")).otherwise(shown)
        tokens = F.when(kind == name, count(part)).otherwise(tokens)
    attached = F.coalesce(kind.isin(*VISITORS), F.lit(False))
    return F.struct(
        F.when(place > 0, "\n").otherwise("").alias("before"), shown.alias("shown"),
        (trained & ~attached).alias("loss"), F.when(attached, kind).alias("type"),
        part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))


def _mark(text: Column) -> Column:
    return F.struct(
        F.lit("").alias("before"), text.alias("shown"), F.lit(False).alias("loss"),
        F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("long").alias("tokens"))


def _fields(row: Column, *names: str) -> Column:
    return F.struct(*(row[name].alias(name) for name in names))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, parts)``:

    * ``formatted``: all turns in order, parts of a turn on lines of their own,
    * ``loss_spans``: ``start, length`` (characters) of the text to learn from, which is
      the text of ``trained_role``,
    * ``attachments``: ``turn, type, ref, start, tokens`` for each placeholder, in order,
    * ``attachment_tokens``: what the placeholders expand to in total.

    Null text is empty, as is a null role; a line break in a role becomes a space. A part of
    unknown type counts as text. A turn without parts is an empty turn. Turns with one
    number are ordered by role and content, null numbers first; repeated turns stay. Rows
    without ``conv_id`` form one conversation. Other columns are left out.

    A conversation is one text, so its turns meet in one task, however many there are.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    trained = F.coalesce(F.col("role") == trained_role, F.lit(False))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    content = F.transform(parts, lambda part, place: _visit(part, place, trained))
    pieces = F.concat(F.array(_mark(F.concat(F.lit(START), escape(role), F.lit("\n")))), content,
                      F.array(_mark(F.lit(f"{END}\n"))))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    numbered = turns.select("conv_id", "turn", F.row_number().over(in_order).alias("_n"), pieces.alias("_pieces"))
    rows = numbered.select("conv_id", "turn", "_n", F.posexplode("_pieces").alias("_k", "_p")).select(
        "conv_id", "turn", "_n", "_k", "_p.*")
    until = Window.partitionBy("conv_id").orderBy("_n", "_k").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("before") + F.char_length("shown")
    placed = rows.withColumn("start", F.sum(length).over(until) - F.char_length("shown"))
    listed = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "_n", "_k", "turn", F.concat("before", "shown").alias("text"), "start",
        F.char_length("shown").cast("long").alias("length"), "loss", "type", "ref", "tokens"))).alias("_all"))
    attached = F.filter("_all", lambda p: p["type"].isNotNull())
    return listed.select(
        "conv_id", F.array_join(F.transform("_all", lambda p: p["text"]), "").alias("formatted"),
        F.transform(F.filter("_all", lambda p: p["loss"]), lambda p: _fields(p, "start", "length")).alias("loss_spans"),
        F.transform(attached, lambda p: _fields(p, "turn", "type", "ref", "start", "tokens")).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, p: total + p["tokens"]).alias("attachment_tokens"))


def read_back(chats: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars`` from what ``format_chats`` returns:
    each turn's ``role`` and ``text`` and all text to learn from, as they were before."""
    turns = F.transform(
        F.filter(F.split("formatted", r"<\|im_start\|>"), lambda _, place: place > 0),
        lambda turn: F.struct(
            unescape(F.substring_index(turn, "\n", 1)).alias("role"),
            unescape(F.substr(turn, F.instr(turn, "\n") + 1,
                              F.char_length(turn) - F.instr(turn, "\n") - len(END) - 1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("loss_text"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))

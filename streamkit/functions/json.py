"""JSON document expressions built on Spark's VARIANT type.

A document is parsed once per row with ``try_parse_json`` (null when the text is
not valid JSON) and fields are read from the binary variant, so a row with many
fields is not re-parsed per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamkit.functions.text import col_of


_END = "\u0001end of document"


def parse_any(c: str | Column) -> Column:
    """The parsed document as VARIANT, or null when the text is not valid JSON.

    The parser stops after the first value and ignores what follows. So the text is
    parsed as the first item of a list whose second one must be found right behind it.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), col_of(c), F.lit(f',"{_END}"]'.replace("\u0001", "\\u0001"))))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == _END,
                  F.try_variant_get(listed, "$[0]", "variant"))


def parse_object(c: str | Column) -> Column:
    """The parsed document when it is a JSON object, else null."""
    v = parse_any(c)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def json_string(v: str | Column, path: str) -> Column:
    """String at ``path``; null when absent or JSON null."""
    return F.try_variant_get(col_of(v), path, "string")


def json_text(v: str | Column, path: str) -> Column:
    """The JSON string at ``path``, exactly as written; null for anything else."""
    x = F.try_variant_get(col_of(v), path, "variant")
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def json_long(v: str | Column, path: str) -> Column:
    """Integer at ``path`` when it is a JSON integer that fits 64 bits, else null."""
    x = F.try_variant_get(col_of(v), path, "variant")
    return F.when(F.schema_of_variant(x) == "BIGINT", F.try_variant_get(x, "$", "bigint"))


def json_timestamp(v: str | Column, path: str) -> Column:
    """Timestamp from a JSON string at ``path`` that starts with a full ISO-8601 date; null
    when absent, of another type or unparseable."""
    x = F.try_variant_get(col_of(v), path, "variant")
    text = F.try_variant_get(x, "$", "string")
    dated = (F.schema_of_variant(x) == "STRING") & text.rlike(r"^\s*\d{4}-\d{2}-\d{2}")
    return F.when(dated, text.try_cast("timestamp"))

"""Row-wise text operators: cleaning, extraction, tokenising, routing.

Everything here is a narrow projection or filter built from JVM expressions
(higher-order array functions included), so it pipelines with the scan and works
unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.functions.text import (
    col_of, is_double, normalize, split_fields, to_double, trim_ws,
)


def filter_text_lines(df: DataFrame, col: str = "value", min_len: int = 4) -> DataFrame:
    """Keep lines that are not numbers and whose untrimmed length is at least ``min_len``."""
    return df.filter(~is_double(trim_ws(col)) & (F.length(col) >= min_len))


def filter_numeric_lines(df: DataFrame, col: str = "value", min_len: int = 4) -> DataFrame:
    """Keep lines that are numbers and whose untrimmed length is at least ``min_len``."""
    return df.filter(is_double(trim_ws(col)) & (F.length(col) >= min_len))


def normalize_text(df: DataFrame, col: str = "value", out: str = "cleaned") -> DataFrame:
    """Trim (Java rules) and lower-case ``col`` into ``out``."""
    return df.withColumn(out, normalize(col))


def extract_field(df: DataFrame, col: str = "value", sep: str = ",", index: int = 1,
                  out: str = "field") -> DataFrame:
    """The trimmed ``index``-th field; rows with fewer fields are dropped."""
    fields = split_fields(col, sep)
    return (df.withColumn("_f", fields).filter(F.size("_f") > index)
            .withColumn(out, trim_ws(F.get(F.col("_f"), index))).drop("_f"))


def split_items(c: str | Column, sep: str = "\t") -> Column:
    """Trimmed items of a list field (trailing empty items dropped, ``""`` gives ``[""]``)."""
    return F.transform(split_fields(trim_ws(c), sep), lambda x: trim_ws(x))


def explode_multivalue(df: DataFrame, col: str, sep: str = "\t",
                       pos: str = "pos", out: str = "item") -> DataFrame:
    """One row per item of a ``sep``-separated list, with its 0-based position."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, F.posexplode(split_items(col, sep)).alias(pos, out))


def tokenize_words(c: str | Column) -> Column:
    """Lower-case word tokens: split at spaces, trim, drop empties, lower-case,
    then delete everything but ASCII letters and digits (a piece may end up empty)."""
    pieces = F.transform(F.split(col_of(c), " ", -1), lambda x: trim_ws(x))
    kept = F.filter(pieces, lambda x: x != "")
    return F.transform(kept, lambda x: F.regexp_replace(F.lower(x), "[^A-Za-z0-9]", ""))


def render_pairs(tokens: str | Column) -> Column:
    """Render tokens as ``(word,1), (word,1)``; empty string for no tokens."""
    return F.array_join(F.transform(col_of(tokens), lambda t: F.concat(F.lit("("), t, F.lit(",1)"))), ", ")


def field_initials(c: str | Column, sep: str = ",") -> Column:
    """First code point of every untrimmed field, joined without separator."""
    return F.array_join(F.transform(split_fields(c, sep), lambda x: F.substring(x, 1, 1)), "")


def number_tokens(c: str | Column) -> Column:
    """Space-separated tokens of a number line, trailing empty tokens dropped."""
    return split_fields(c, " ")


def all_numbers(tokens: str | Column) -> Column:
    """True when every token, trimmed, is a number."""
    return F.forall(col_of(tokens), lambda t: is_double(trim_ws(t)))


def line_sum(tokens: str | Column) -> Column:
    """Left-to-right sum of the numeric tokens."""
    return F.aggregate(col_of(tokens), F.lit(0.0), lambda acc, t: acc + to_double(trim_ws(t)))


def line_product(tokens: str | Column) -> Column:
    """Left-to-right product of the numeric tokens."""
    return F.aggregate(col_of(tokens), F.lit(1.0), lambda acc, t: acc * to_double(trim_ws(t)))


def valid_number_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Number lines whose every token is a number, with ``sum`` and ``product``."""
    tokens = number_tokens(col)
    return (df.withColumn("_t", tokens).filter(all_numbers("_t"))
            .withColumn("sum", line_sum("_t")).withColumn("product", line_product("_t")).drop("_t"))


def row_sum_product(df: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Two tagged rows per valid number line: ``op = Sum`` and ``op = Product``."""
    keep = keep or [c for c in df.columns if c != col]
    nums = valid_number_lines(df, col)
    pairs = F.array(F.struct(F.lit("Sum").alias("op"), F.col("sum").alias("result")),
                    F.struct(F.lit("Product").alias("op"), F.col("product").alias("result")))
    return nums.select(*keep, F.col(col).alias("line"), F.inline(pairs))


def json_field_default(c: str | Column, path: str, default: str = "unknown") -> Column:
    """String at JSON ``path`` (``$.a.b``) of a document, or ``default`` when absent or
    null. ``c`` is a variant column (see :func:`streamkit.functions.json.parse_object`)."""
    return F.coalesce(F.try_variant_get(col_of(c), path, "string"), F.lit(default))


def route_labels(routes: dict[str, Column], default: str) -> Column:
    """Array of labels whose predicate holds; ``[default]`` when none does."""
    hits = F.filter(F.array(*[F.when(pred, F.lit(label)) for label, pred in routes.items()]),
                    lambda x: x.isNotNull())
    return F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(default)))


def split_route(df: DataFrame, routes: dict[str, Column], default: str,
                out: str = "routes") -> dict[str, DataFrame]:
    """Label rows and select by label: one DataFrame per label (a row may carry several)."""
    labelled = df.withColumn(out, route_labels(routes, default))
    return {label: labelled.filter(F.array_contains(out, label))
            for label in [*routes, default]}


def starts_with_a(c: str | Column) -> Column:
    """Case-sensitive, untrimmed test for a leading ``a``."""
    return F.coalesce(col_of(c).startswith("a"), F.lit(False))

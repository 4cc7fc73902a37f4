"""Jobs over the tutor speciality feed (``handle,item<TAB>item...`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.aggregates import running_count
from streamkit.operators.parsing import TUTOR_LINE, parse_delimited
from streamkit.operators.text import split_items
from streamkit.operators.udf import udtf_flat_map
from streamkit.operators.windows import windowed_count
from streamkit.plans.sizing import seq_buckets
from streamkit.sources.tables import read_table

JAVA_TRIM = "".join(chr(c) for c in range(0x21))


def tutor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines with at least two comma fields: ``seq, arrived, handle, specialities``."""
    lines = read_table(spark, base, "speciality_lines").select("seq", "arrived", "value")
    return parse_delimited(lines, TUTOR_LINE)


def speciality_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Each tutor line's speciality list (second comma field, trimmed)."""
    return tutor_lines(spark, base).select("seq", "handle", "specialities")


def speciality_items(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed item: ``seq, arrived, pos, handle, item``."""
    return items_of(tutor_lines(spark, base))


def items_of(tutors: DataFrame) -> DataFrame:
    return tutors.select(
        "seq", "arrived", "handle", F.posexplode(split_items("specialities")).alias("pos", "item"))


def speciality_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per tab-separated speciality item with its position."""
    return speciality_items(spark, base).select("seq", "pos", "handle", "item")


def running_speciality_counts(spark: SparkSession, base: str,
                              rows_per_bucket: int | None = None) -> DataFrame:
    """Running count of each item in arrival order (line, then position)."""
    lines = read_table(spark, base, "speciality_lines").select("seq", "arrived", "value")
    items = items_of(parse_delimited(lines, TUTOR_LINE)).select("seq", "pos", "item")
    return running_count(items, ["item"], ["seq", "pos"],
                         buckets=seq_buckets(spark, base, "speciality_lines", rows_per_bucket)).select(
        "seq", "pos", "item", "running_count")


def speciality_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Listings per item per 10-second arrival window."""
    return windowed_count(speciality_items(spark, base), ["item"], "arrived", "10 seconds",
                          out="listings")


def explode_tutor_line(row: dict):
    """Flat-map function: one tutor line in, one row per speciality item out."""
    value = row["value"]
    if value is None:
        return
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return
    items = fields[1].strip(JAVA_TRIM).split("\t")
    while len(items) > 1 and items[-1] == "":
        items.pop()
    handle = fields[0].strip(JAVA_TRIM)
    for pos, item in enumerate(items):
        yield {"seq": row["seq"], "pos": pos, "handle": handle, "item": item.strip(JAVA_TRIM)}


def udtf_flat_map_specialities(spark: SparkSession, base: str) -> DataFrame:
    """Speciality items produced by a caller-supplied Python flat-map function."""
    lines = read_table(spark, base, "speciality_lines").select("seq", "value")
    return udtf_flat_map(lines, explode_tutor_line, "seq long, pos int, handle string, item string")


def speciality_associations(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of specialities that tutors combine: how many do, and how much more often than chance.

    A tutor's items are made distinct first, so a tutor who sends the same list a thousand times
    gives each pair once, and pairs are counted within each task before they move.
    """
    items = items_of(tutor_lines(spark, base)).select("handle", F.lower("item").alias("item")).filter("item <> ''")
    tutors = items.groupBy("handle").agg(F.array_sort(F.collect_set("item")).alias("items"))
    later = F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    pairs = (tutors.select(F.inline(F.flatten(later))).groupBy("item_a", "item_b")
             .agg(F.count(F.lit(1)).alias("tutors")))
    having = tutors.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("having"))
    everyone = tutors.agg(F.count(F.lit(1)).alias("everyone"))
    for side in ("item_a", "item_b"):
        pairs = pairs.join(having.select(F.col("item").alias(side), F.col("having").alias(f"with_{side}")), side)
    # One row: the number of tutors.
    return pairs.join(F.broadcast(everyone)).select("item_a", "item_b", "tutors", (
        F.col("tutors") * F.col("everyone") / (F.col("with_item_a") * F.col("with_item_b"))).alias("lift"))

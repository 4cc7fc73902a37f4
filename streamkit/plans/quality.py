"""Feed quality: how many lines of each feed its parser accepts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.parsing import (
    COURSE_LINE, EDGE_LINE, LAP_LINE, SIGNUP_LINE, TIMED_COUNT_LINE, TUTOR_LINE, VALID, VERTEX_LINE,
    WORK_LINE, Layout, parse_delimited,
)
from streamkit.operators.text import all_numbers, number_tokens
from streamkit.sources.json_feed import typed_posts
from streamkit.sources.tables import read_table

# Each line feed with the layout its ingest job applies.
LINE_FEEDS: dict[str, Layout] = {
    "count_lines": TIMED_COUNT_LINE,
    "signup_lines": SIGNUP_LINE,
    "course_lines": COURSE_LINE,
    "work_lines": WORK_LINE,
    "lap_lines": LAP_LINE,
    "vertex_lines": VERTEX_LINE,
    "edge_lines": EDGE_LINE,
    "speciality_lines": TUTOR_LINE,
}


def _summary(flagged: DataFrame, feed: str) -> DataFrame:
    return flagged.agg(F.count_if(F.col(VALID)).alias("valid_lines"),
                       F.count_if(~F.col(VALID)).alias("quarantined_lines")).select(
        F.lit(feed).alias("feed"), F.col("valid_lines").cast("long"),
        F.col("quarantined_lines").cast("long"))


def ingest_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: lines its parser accepts and lines it would quarantine.

    Every feed is counted with one partially aggregated pass; the per-feed rows
    are then unioned.
    """
    parts = [_summary(parse_delimited(read_table(spark, base, feed).select("value"), layout,
                                      keep=[], on_error="quarantine"), feed)
             for feed, layout in LINE_FEEDS.items()]
    parts.append(_summary(typed_posts(read_table(spark, base, "messages").select("value"), keep=[]),
                          "messages"))
    numbers = read_table(spark, base, "number_lines").select(number_tokens("value").alias("_t"))
    parts.append(_summary(numbers.select(F.coalesce(all_numbers("_t"), F.lit(False)).alias(VALID)), "number_lines"))
    return reduce(DataFrame.unionByName, parts)

"""Jobs over the social post feed (one JSON document per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.json import json_long, json_text, parse_any, parse_object
from streamkit.operators.parsing import write_ingest
from streamkit.operators.text import json_field_default
from streamkit.operators.windows import windowed_count
from streamkit.session import job_dir
from streamkit.sources.json_feed import POST_FIELDS, typed_posts
from streamkit.sources.tables import read_table

LOCATION = "$.user.location"


def posts(spark: SparkSession, base: str) -> DataFrame:
    """Rows ``seq, arrived, value, doc`` with the parsed document, whatever its type
    (null when invalid)."""
    return read_table(spark, base, "messages").select(
        "seq", "arrived", "value", parse_any("value").alias("doc"))


def json_feed_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed post rows written to a table; documents that are not JSON objects quarantined."""
    flagged = typed_posts(read_table(spark, base, "messages").select("seq", "value"))
    result = write_ingest(flagged, out or job_dir(spark, "json_feed_ingest"),
                          typed=["seq", *POST_FIELDS], raw=["seq", "value"])
    return result.valid


def message_locations(spark: SparkSession, base: str) -> DataFrame:
    """Each valid post's user location, or ``unknown``."""
    return (posts(spark, base).filter(F.col("doc").isNotNull())
            .select("seq", json_field_default("doc", LOCATION).alias("location")))


def location_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per user location per 10-second arrival window."""
    located = (posts(spark, base).filter(F.col("doc").isNotNull())
               .select("arrived", json_field_default("doc", LOCATION).alias("location")))
    return windowed_count(located, ["location"], "arrived", "10 seconds", out="posts")


def live_posts(spark: SparkSession, base: str) -> DataFrame:
    """The posts that are still up, each once and in its latest version.

    The feed sends posts again when they change, and delete notices that withdraw them, in any order:
    a notice also withdraws what arrives after it. ``deliveries`` counts how often a post came.

    Posts and notices are merged by id in one aggregation, so each task keeps only the latest
    version of what it has seen, however often a post is sent.
    """
    docs = read_table(spark, base, "messages").select("seq", parse_object("value").alias("doc")).filter("doc IS NOT NULL")
    post, withdrawn = json_long("doc", "$.id"), json_long("doc", "$.delete.status.id")
    content = F.struct("seq", json_text("doc", "$.text").alias("text"),
                       F.coalesce(json_text("doc", LOCATION), F.lit("unknown")).alias("location"))
    # A document may be a post and a notice at once.
    events = docs.select(F.inline(F.array(
        F.struct(post.alias("id"), content.alias("version")),
        F.struct(withdrawn.alias("id"), F.lit(None).alias("version"))))).filter("id IS NOT NULL")
    merged = events.groupBy("id").agg(
        F.max("version").alias("version"), F.count("version").alias("deliveries"),
        F.count_if(F.col("version").isNull()).alias("notices"))
    return merged.filter("notices = 0").select("id", "version.*", "deliveries")

"""JSON post feeds: one document per line, typed with the VARIANT parser.

:func:`typed_posts` works on batch and streaming DataFrames alike; it parses
each document once and reads every field from the parsed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.json import json_long, json_string, json_timestamp, parse_object
from streamkit.operators.parsing import VALID

POST_FIELDS = ["id", "created_at", "lang", "text", "user_id", "handle", "location"]


def typed_posts(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed post fields plus ``_valid`` (the line is a JSON object) and the raw line.

    Integers are null unless they are JSON integers that fit 64 bits; strings are
    null when absent or JSON null; user fields are null without a user object.
    """
    keep = [c for c in df.columns if c != value] if keep is None else keep
    docs = df.select(*keep, F.col(value), parse_object(value).alias("_doc"))
    return docs.select(
        *keep, F.col(value), json_long("_doc", "$.id").alias("id"),
        json_timestamp("_doc", "$.created_at").alias("created_at"),
        json_string("_doc", "$.lang").alias("lang"), json_string("_doc", "$.text").alias("text"),
        json_long("_doc", "$.user.id").alias("user_id"),
        json_string("_doc", "$.user.handle").alias("handle"),
        json_string("_doc", "$.user.location").alias("location"),
        F.col("_doc").isNotNull().alias(VALID))


def json_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of typed posts from text files of JSON lines arriving under ``path``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return typed_posts(reader.load(path))

"""Jobs over the sign-up feed (``course,country,n`` lines)."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.parsing import SIGNUP_LINE, parse_delimited, write_ingest
from streamkit.operators.udf import window_apply
from streamkit.operators.windows import count_window_histogram, count_window_numbers
from streamkit.plans.sizing import seq_buckets
from streamkit.session import job_dir
from streamkit.sinks.files import read_batches
from streamkit.sources.tables import read_table, stream_table
from streamkit.streaming.carried import run_carried
from streamkit.streaming.functions import window_step

BLOCK_ROWS = 5


def signup_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "signup_lines").select("seq", "value")


def valid_signups(spark: SparkSession, base: str) -> DataFrame:
    """Typed sign-ups ``seq, course, country, n``; other lines skipped."""
    return parse_delimited(signup_lines(spark, base), SIGNUP_LINE)


def ingest_signup_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed sign-up rows written to a table; invalid lines quarantined with seq and line."""
    flagged = parse_delimited(signup_lines(spark, base), SIGNUP_LINE, on_error="quarantine")
    result = write_ingest(flagged, out or job_dir(spark, "ingest_signup_lines"),
                          typed=["seq", "course", "country", "n"], raw=["seq", "value"])
    return result.valid


def signup_totals_by_course_country(spark: SparkSession, base: str) -> DataFrame:
    """Total sign-ups and valid lines per exact (course, country)."""
    return valid_signups(spark, base).groupBy("course", "country").agg(
        F.sum(F.col("n").cast("long")).alias("total"), F.count(F.lit(1)).alias("lines"))


def us_signup_count_window_histogram(spark: SparkSession, base: str,
                                     rows_per_bucket: int | None = None) -> DataFrame:
    """Per complete block of five sign-ups of the whole feed, course -> US bookings."""
    lines = signup_lines(spark, base)
    return count_window_histogram(parse_delimited(lines, SIGNUP_LINE), "course",
                                  F.col("country") == "US", ["seq"], BLOCK_ROWS,
                                  buckets=seq_buckets(spark, base, "signup_lines", rows_per_bucket))


def us_histogram_window(rows: dict[str, np.ndarray]) -> list[tuple]:
    """Window function: one block's rows in, its US booking histogram out (if complete)."""
    if len(rows["course"]) != BLOCK_ROWS:
        return []
    us = Counter(course for course, country in zip(rows["course"], rows["country"]) if country == "US")
    return [(rows["window_no"][0], dict(us.most_common()))]


def window_apply_udf(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Count windows of five sign-ups handed whole to a Python window function."""
    lines = signup_lines(spark, base)
    blocks = count_window_numbers(parse_delimited(lines, SIGNUP_LINE), [], ["seq"], BLOCK_ROWS,
                                  buckets=seq_buckets(spark, base, "signup_lines", rows_per_bucket))
    return window_apply(blocks.select("window_no", "course", "country"), [], ["window_no"],
                        us_histogram_window, "window_no long, counts map<string,bigint>", raw=True)


def stream_window_apply(spark: SparkSession, base: str, work: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Every five sign-ups of the stream handed whole to a Python window function, once they have arrived."""
    work = work or job_dir(spark, "stream_window_apply")
    signups = parse_delimited(stream_table(spark, base, "signup_lines", files_per_batch).select("seq", "value"),
                              SIGNUP_LINE)
    step = window_step([], "seq", BLOCK_ROWS, ["course", "country"], us_histogram_window,
                       "window_no long, counts map<string,bigint>", raw=True)
    run_carried(signups, step, f"{work}/out", f"{work}/state", f"{work}/checkpoint", order="seq")
    return read_batches(spark, f"{work}/out")

"""Jobs over the course-record feed (``course,length,area`` lines)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.aggregates import group_avg, group_sum, running_avg
from streamkit.operators.parsing import COURSE_LINE, parse_delimited, write_ingest
from streamkit.operators.text import field_initials
from streamkit.operators.udf import group_reduce, keyed_running_reduce
from streamkit.plans.sizing import seq_buckets
from streamkit.session import job_dir
from streamkit.sinks.files import read_batches
from streamkit.sources.tables import read_table, stream_table
from streamkit.streaming.carried import run_carried, running_avg_step
from streamkit.streaming.functions import reduce_step


def valid_courses(spark: SparkSession, base: str) -> DataFrame:
    """Typed course records ``seq, course, length, area``; other lines skipped."""
    lines = read_table(spark, base, "course_lines").select("seq", "value")
    return parse_delimited(lines, COURSE_LINE)


def running_avg_course_length(spark: SparkSession, base: str,
                              rows_per_bucket: int | None = None) -> DataFrame:
    """Running mean course length per subject area, one row per valid record."""
    lines = read_table(spark, base, "course_lines").select("seq", "value")
    courses = parse_delimited(lines, COURSE_LINE)
    return running_avg(courses, ["area"], "length", ["seq"],
                       buckets=seq_buckets(spark, base, "course_lines", rows_per_bucket)).select("seq", "area", "running_avg")


def batch_avg_course_length(spark: SparkSession, base: str) -> DataFrame:
    """Mean course length per subject area over the whole file."""
    return group_avg(valid_courses(spark, base), ["area"], "length", out="avg_length")


def course_length_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total length per course name, case-insensitively."""
    return group_sum(valid_courses(spark, base), [F.lower("course").alias("course")],
                     "length", out="total_length")


def ingest_course_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed course rows written to a table; invalid lines quarantined with seq and line."""
    lines = read_table(spark, base, "course_lines").select("seq", "value")
    flagged = parse_delimited(lines, COURSE_LINE, on_error="quarantine")
    result = write_ingest(flagged, out or job_dir(spark, "ingest_course_lines"),
                          typed=["seq", "course", "length", "area"], raw=["seq", "value"])
    return result.valid


def course_field_initials(spark: SparkSession, base: str) -> DataFrame:
    """First character of every comma field of each course record, joined."""
    lines = read_table(spark, base, "course_lines").select("seq", "value")
    return lines.select("seq", field_initials("value").alias("initials"))


def add_sum_count(acc: tuple, row: tuple) -> tuple:
    """Reduce function over ``(sum, count)`` pairs (associative)."""
    return (acc[0] + row[0], acc[1] + row[1])


def keyed_running_reduce_courses(spark: SparkSession, base: str,
                                 rows_per_bucket: int | None = None) -> DataFrame:
    """Running mean length per area from a caller-supplied reduce over (sum, count)."""
    lines = read_table(spark, base, "course_lines").select("seq", "value")
    courses = parse_delimited(lines, COURSE_LINE).select(
        "area", "seq", "length", F.lit(1).cast("long").alias("one"))
    folded = keyed_running_reduce(courses, ["area"], ["seq"], ["length", "one"], add_sum_count,
                                  "length_sum double, rows long", associative=True,
                                  buckets=seq_buckets(spark, base, "course_lines", rows_per_bucket))
    return folded.select("seq", "area", (F.col("length_sum") / F.col("rows")).alias("running_avg"))


def partial_sum_count(pdf: pd.DataFrame) -> pd.DataFrame:
    """Combiner: one partial (sum, count) row for a slice of one area's rows."""
    return pd.DataFrame({"area": [pdf["area"].iloc[0]], "s": [float(pdf["length"].sum(skipna=False))],
                         "c": [int(len(pdf))]})


def final_avg(pdf: pd.DataFrame) -> pd.DataFrame:
    """Group function: all partial rows of one area to its mean."""
    return pd.DataFrame({"area": [pdf["area"].iloc[0]],
                         "avg_length": [float(pdf["s"].sum(skipna=False)) / float(pdf["c"].sum())]})


def group_reduce_udf(spark: SparkSession, base: str) -> DataFrame:
    """Mean length per area from caller-supplied Python group functions, combined per batch."""
    courses = valid_courses(spark, base).select("area", "length")
    return group_reduce(courses, ["area"], final_avg, "area string, avg_length double",
                        partial=partial_sum_count, partial_schema="area string, s double, c long")


def resumable_running_avg_course_length(spark: SparkSession, base: str,
                                        work: str | None = None) -> DataFrame:
    """Streaming running mean per area. Each micro-batch runs the batch prefix scan;
    per-area (sum, count) state is carried between batches in files written per
    batch id, so a restarted run resumes without lost or repeated rows."""
    work = work or job_dir(spark, "resumable_running_avg_course_length")
    lines = stream_table(spark, base, "course_lines").select("seq", "value")
    run_carried(parse_delimited(lines, COURSE_LINE).select("seq", "area", "length"),
                running_avg_step("area", "length"), f"{work}/out", f"{work}/checkpoint/carried", f"{work}/checkpoint",
                order="seq")
    return read_batches(spark, f"{work}/out")


def stream_keyed_running_reduce(spark: SparkSession, base: str, work: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Streaming total length and number of records per area after every record, folded by a
    caller-supplied reduce function."""
    work = work or job_dir(spark, "stream_keyed_running_reduce")
    courses = parse_delimited(stream_table(spark, base, "course_lines", files_per_batch).select("seq", "value"),
                              COURSE_LINE).select("seq", "area", "length", F.lit(1).cast("long").alias("one"))
    step = reduce_step(["area"], "seq", ["length", "one"], add_sum_count, "total double, n long", associative=True)
    run_carried(courses, step, f"{work}/out", f"{work}/state", f"{work}/checkpoint", order="seq")
    return read_batches(spark, f"{work}/out").select("seq", "area", "total", "n")

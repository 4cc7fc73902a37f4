"""Jobs that bring several feeds of the course platform together by course.

Course names are compared without regard to case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.combine import latest_before
from streamkit.operators.parsing import (
    COUNT_LINE, COURSE_LINE, SIGNUP_LINE, TIMED_COUNT_LINE, Layout, parse_delimited,
)
from streamkit.operators.running import plan_buckets, running_aggregate
from streamkit.plans.sizing import seq_buckets
from streamkit.sources.tables import read_table


def _by_course(lines: DataFrame, layout: Layout) -> DataFrame:
    return parse_delimited(lines, layout).withColumn("course", F.lower("course"))


def _feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name).select("seq", "arrived", "value")


def _time_buckets(spark: SparkSession, base: str, names: list[str], rows_per_bucket: int | None):
    """A scan plan over the arrival times of all feeds in ``names``."""
    times = [read_table(spark, base, name, spread=False).select(F.unix_micros("arrived").alias("at")) for name in names]
    return plan_buckets(times[0].unionAll(times[1]), "at", rows_per_bucket)


def enrolments_with_course_record(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Every enrolment with the area and length that its course had when it arrived; null where
    the course had no record yet. Course records change over time, so today's would credit old
    enrolments to the wrong area."""
    enrolments = _by_course(_feed(spark, base, "count_lines"), COUNT_LINE)
    records = _by_course(_feed(spark, base, "course_lines"), COURSE_LINE)
    buckets = _time_buckets(spark, base, ["count_lines", "course_lines"], rows_per_bucket)
    return latest_before(enrolments, records, ["course"], "arrived", "seq", ["area", "length"], buckets).select(
        "seq", "course", "n", "area", "length")


def hourly_area_report(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Enrolments and courses per subject area and hour of arrival. Lines that their source sent
    again count once, when they first arrived, and for the area that their course had then."""
    first = (_feed(spark, base, "count_lines").groupBy("value")
             .agg(F.min_by("arrived", "seq").alias("arrived")))
    enrolments = _by_course(first, TIMED_COUNT_LINE).select("course", "n", "arrived")
    records = _by_course(_feed(spark, base, "course_lines"), COURSE_LINE)
    buckets = _time_buckets(spark, base, ["count_lines", "course_lines"], rows_per_bucket)
    placed = latest_before(enrolments, records, ["course"], "arrived", "seq", ["area"], buckets)
    return placed.groupBy(F.coalesce("area", F.lit("unknown")).alias("area"),
                          F.date_trunc("hour", "arrived").alias("hour_start")).agg(
        F.sum(F.col("n").cast("long")).alias("total"), F.count_distinct("course").alias("courses"))


def course_activity_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per course that any of three feeds names: its current area and length, and its
    enrolments and sign-ups in total.

    The feeds are merged and aggregated once: every task sums up its part first, so a busy course
    costs one row per task, and courses that only one feed knows need no outer joins.
    """
    records = _by_course(_feed(spark, base, "course_lines"), COURSE_LINE).select(
        "course", "seq", F.struct("area", "length").alias("record"))
    enrolments = _by_course(_feed(spark, base, "count_lines"), COUNT_LINE).select(
        "course", F.col("n").cast("long").alias("enrolled"))
    signups = _by_course(_feed(spark, base, "signup_lines"), SIGNUP_LINE).select(
        "course", F.col("n").cast("long").alias("signups"))
    merged = records.unionByName(enrolments, True).unionByName(signups, True)
    return merged.groupBy("course").agg(
        F.max_by("record", "seq").alias("record"),
        F.coalesce(F.sum("enrolled"), F.lit(0)).alias("enrolled"),
        F.coalesce(F.sum("signups"), F.lit(0)).alias("signups"),
    ).select("course", "record.area", "record.length", "enrolled", "signups")


def course_record_history(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """The versions of every course record, and from when to when each was valid.

    Records in a row with the same area and length are one version; a return to earlier values
    is a new one. Both steps are prefix scans, so a course with very many records takes many tasks.
    """
    records = _by_course(_feed(spark, base, "course_lines"), COURSE_LINE)
    buckets = seq_buckets(spark, base, "course_lines", rows_per_bucket)
    held = F.struct("seq", F.struct("area", "length").alias("record"))
    before = running_aggregate(records.withColumn("_held", held), ["course"], ["seq"],
                               {"_before": ("max", "_held")}, inclusive=False, buckets=buckets)
    same = F.coalesce(F.col("_before.record") == F.struct("area", "length"), F.lit(False))
    numbered = running_aggregate(before.withColumn("_new", (~same).cast("long")), ["course"], ["seq"],
                                 {"version": ("sum", "_new")}, buckets=buckets)
    versions = numbered.groupBy("course", "version").agg(
        F.first("area").alias("area"), F.first("length").alias("length"),
        F.min_by("arrived", "seq").alias("valid_from"), F.count(F.lit(1)).alias("records"))
    following = versions.select("course", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["course", "version"], "left").select(
        "course", "version", "area", "length", "valid_from", "valid_to", "records")

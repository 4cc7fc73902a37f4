"""Jobs built on the bucketed prefix scan give the same result when the order
range is cut into many small buckets (the layout a large feed gets)."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from streamkit.operators.running import plan_buckets, running_aggregate
from streamkit.plans import chat, counts, courses, laps, signups, specialities

from .compare import diff

SMALL_BUCKETS = {"rows_per_bucket": 257}

JOBS = {
    "running_speciality_counts": specialities.running_speciality_counts,
    "running_best_lap": laps.running_best_lap,
    "running_avg_course_length": courses.running_avg_course_length,
    "keyed_running_reduce": courses.keyed_running_reduce_courses,
    "session_count_sum_by_course": counts.session_count_sum_by_course,
    "count_window_sum_by_course": counts.count_window_sum_by_course,
    "watermark_assignment": counts.watermark_assignment,
    "event_time_window_sum": counts.event_time_window_sum,
    "late_row_report": counts.late_row_report,
    "event_time_sliding_sum": counts.event_time_sliding_sum,
    "us_signup_count_window_histogram": signups.us_signup_count_window_histogram,
    "window_apply_udf": signups.window_apply_udf,
    "marker_word_counts": chat.marker_word_counts,
    "marker_word_counts_reset": chat.marker_word_counts_reset,
    "marker_distinct_words": chat.marker_distinct_words,
    "marker_total_count": chat.marker_total_count,
    "marker_word_counts_by_channel": chat.marker_word_counts_by_channel,
    "marker_total_count_by_channel": chat.marker_total_count_by_channel,
}


def test_rows_are_shuffled_once(spark):
    """Besides them only totals move: what each task has added up, and the carry made of them."""
    rows = spark.range(1000).selectExpr("id AS seq", "nullif(id % 3, 0) AS key", "id AS x", "repeat('y', 9) AS wide")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        summed = running_aggregate(rows, ["key"], ["seq"], {"total": ("sum", "x")}, rows_per_bucket=100)
        plan = summed._jdf.queryExecution().executedPlan().toString().splitlines()
        found = {row.seq: row.total for row in summed.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the rows, one for the tasks' totals, two that bring the carry into order and to the rows.
    assert sum("Exchange" in line for line in plan) == 4
    assert found == {k: sum(range(k % 3, k + 1, 3)) for k in range(1000)}


def test_only_keys_that_go_on_carry_something(spark):
    """Keys in one bucket, keys in all, a null key, missing values and NaN give what a single bucket gives."""
    rows = spark.range(600).selectExpr(
        "id AS seq", "CASE WHEN id % 3 = 0 THEN 'all' WHEN id % 3 = 1 THEN concat('one', id) END AS key",
        "CASE WHEN id % 7 < 4 THEN null WHEN id = 405 THEN double('NaN') ELSE id * 1.0D END AS x")
    aggs = {"total": ("sum", "x"), "n": ("count", "x"), "low": ("min", "x"), "high": ("max", "x")}
    cut = running_aggregate(rows, ["key"], ["seq"], aggs, rows_per_bucket=50)
    assert diff(cut.collect(), running_aggregate(rows, ["key"], ["seq"], aggs).collect()) == ""
    once = running_aggregate(rows.filter("key LIKE 'one%'"), ["key"], ["seq"], {"low": ("min", "x")}, rows_per_bucket=50)
    assert once.count() == 200
    assert "Join" in once._jdf.queryExecution().executedPlan().toString()
    assert once.collect() and "Join" not in once._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_a_stray_order_value_leaves_the_buckets_even(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") == 5, 10 ** 15).otherwise(F.col("id")).alias("seq"))
    low, width, n = plan_buckets(rows, "seq", 1000)
    sizes = rows.groupBy(F.greatest(F.lit(0), F.least(F.floor((F.col("seq") - low) / width), F.lit(n - 1)))).count()
    assert n > 90 and sizes.agg(F.max("count")).first()[0] < 2100

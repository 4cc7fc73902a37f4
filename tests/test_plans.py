"""Plan shapes: no batch job funnels the whole feed through one task, and Python
runs only in the user-function jobs."""

from __future__ import annotations

import re

import pytest

from streamkit.plans import (
    chat, counts, courses, graph, laps, messages, numbers, quality, quotes, signups, specialities,
    work,
)

from .conftest import data_dir

EXPRESSION_JOBS = [
    specialities.running_speciality_counts, laps.running_best_lap, courses.running_avg_course_length,
    courses.batch_avg_course_length, courses.course_length_totals,
    signups.signup_totals_by_course_country, work.productivity_totals,
    numbers.union_line_sum_product, work.comap_tagged_union, counts.watermark_assignment,
    counts.event_time_window_sum, counts.late_row_report, counts.event_time_sliding_sum,
    numbers.window_join_line_sum_product, work.productivity_cogroup_ratio, graph.vertex_degrees,
    graph.dangling_edges, chat.text_line_scan, quotes.quote_feed_ingest, graph.lenient_vertex_scan,
    chat.marker_word_counts, chat.marker_word_counts_reset, chat.marker_distinct_words,
    chat.marker_total_count, chat.marker_word_counts_by_channel, chat.marker_total_count_by_channel,
    chat.chained_text_cleaning, specialities.speciality_explode, courses.course_field_initials,
    messages.message_locations, counts.tumbling_count_sum_global, counts.sliding_count_sum_by_course,
    counts.session_count_sum_by_course, counts.count_window_sum_by_course,
    signups.us_signup_count_window_histogram, messages.location_window_counts,
    specialities.speciality_window_counts, quotes.quote_window_avg_price, quality.ingest_reject_summary,
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInArrow", "FlatMapGroupsInArrow",
                "FlatMapCoGroupsInArrow", "PythonUDF"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [courses.running_avg_course_length, counts.watermark_assignment,
                                 chat.marker_total_count, counts.session_count_sum_by_course],
                         ids=lambda f: f.__name__)
def test_prefix_scans_partition_by_bucket(spark, job):
    """With many buckets, the row-level window is partitioned by bucket; only the
    small per-bucket totals table may meet in one partition."""
    df = job(spark, data_dir("sf0.01"), rows_per_bucket=500)
    plan = plan_of(df)
    assert "_bucket" in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            partition, order = re.findall(r"\[([^\[\]]*)\]", line)[-2:]
            over_totals = "_bucket" in order and "," not in order
            assert "_bucket" in partition or over_totals

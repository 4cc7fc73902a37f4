"""Every job with a stated result equals its DuckDB SQL on whole tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from streamkit.plans import (
    chat, counts, courses, graph, laps, messages, numbers, quality, quotes, reports, signups,
    specialities, work,
)
from streamkit.plans.sql import expected_sql

from .compare import diff
from .conftest import data_dir

JOBS = {
    "running_speciality_counts": specialities.running_speciality_counts,
    "running_best_lap": laps.running_best_lap,
    "running_avg_course_length": courses.running_avg_course_length,
    "resumable_running_avg_course_length": courses.resumable_running_avg_course_length,
    "batch_avg_course_length": courses.batch_avg_course_length,
    "course_length_totals": courses.course_length_totals,
    "signup_totals_by_course_country": signups.signup_totals_by_course_country,
    "productivity_totals": work.productivity_totals,
    "union_line_sum_product": numbers.union_line_sum_product,
    "comap_tagged_union": work.comap_tagged_union,
    "watermark_assignment": counts.watermark_assignment,
    "event_time_window_sum": counts.event_time_window_sum,
    "late_row_report": counts.late_row_report,
    "event_time_sliding_sum": counts.event_time_sliding_sum,
    "window_join_line_sum_product": numbers.window_join_line_sum_product,
    "productivity_cogroup_ratio": work.productivity_cogroup_ratio,
    "graph_vertex_edge_counts": graph.graph_vertex_edge_counts,
    "vertex_degrees": graph.vertex_degrees,
    "dangling_edges": graph.dangling_edges,
    "udf_map_filter": chat.udf_map_filter_chat,
    "udtf_flat_map": specialities.udtf_flat_map_specialities,
    "keyed_running_reduce": courses.keyed_running_reduce_courses,
    "group_reduce_udf": courses.group_reduce_udf,
    "window_apply_udf": signups.window_apply_udf,
    "text_line_scan": chat.text_line_scan,
    "line_stream_once": chat.line_stream_once,
    "ingest_count_lines": counts.ingest_count_lines,
    "ingest_signup_lines": signups.ingest_signup_lines,
    "ingest_course_lines": courses.ingest_course_lines,
    "ingest_work_lines": work.ingest_work_lines,
    "ingest_lap_lines": laps.ingest_lap_lines,
    "quote_feed_ingest": quotes.quote_feed_ingest,
    "lenient_vertex_scan": graph.lenient_vertex_scan,
    "lenient_edge_scan": graph.lenient_edge_scan,
    "marker_word_counts": chat.marker_word_counts,
    "marker_word_counts_reset": chat.marker_word_counts_reset,
    "marker_distinct_words": chat.marker_distinct_words,
    "marker_total_count": chat.marker_total_count,
    "marker_word_counts_by_channel": chat.marker_word_counts_by_channel,
    "marker_total_count_by_channel": chat.marker_total_count_by_channel,
    "resumable_marker_count": chat.resumable_marker_count,
    "iterate_to_multiple_of_four": numbers.iterate_to_multiple_of_four,
    "word_tokens_to_text": chat.word_tokens_to_text,
    "word_tokens_rolling_files": chat.word_tokens_rolling_files,
    "chained_text_cleaning": chat.chained_text_cleaning,
    "chained_numeric_cleaning": chat.chained_numeric_cleaning,
    "speciality_extraction": specialities.speciality_extraction,
    "speciality_explode": specialities.speciality_explode,
    "course_field_initials": courses.course_field_initials,
    "message_locations": messages.message_locations,
    "split_route_a_words": chat.split_route_a_words,
    "routed_lines_fanout": chat.routed_lines_fanout,
    "tumbling_count_sum_global": counts.tumbling_count_sum_global,
    "tumbling_count_sum_by_course": counts.tumbling_count_sum_by_course,
    "sliding_count_sum_by_course": counts.sliding_count_sum_by_course,
    "session_count_sum_by_course": counts.session_count_sum_by_course,
    "count_window_sum_by_course": counts.count_window_sum_by_course,
    "us_signup_count_window_histogram": signups.us_signup_count_window_histogram,
    "location_window_counts": messages.location_window_counts,
    "speciality_window_counts": specialities.speciality_window_counts,
    "quote_window_avg_price": quotes.quote_window_avg_price,
    "quote_daily_bars": quotes.quote_daily_bars,
    "chat_word_totals": chat.chat_word_totals,
    "stream_tumbling_sum_by_course": counts.stream_tumbling_sum_by_course,
    "marker_word_counts_long": chat.marker_word_counts_long,
    "enrolments_with_course_record": reports.enrolments_with_course_record,
    "hourly_area_report": reports.hourly_area_report,
    "course_activity_report": reports.course_activity_report,
    "course_record_history": reports.course_record_history,
    "runner_ranking": laps.runner_ranking,
    "speciality_associations": specialities.speciality_associations,
    "quote_move_alerts": quotes.quote_move_alerts,
    "stream_drop_resent_lines": counts.stream_drop_resent_lines,
    "ingest_reject_summary": quality.ingest_reject_summary,
}

SQL = expected_sql()


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, scale):
    base = data_dir(scale)
    got = JOBS[name](spark, base).collect()
    want = duck(base, SQL[name])
    assert diff(got, want) == ""

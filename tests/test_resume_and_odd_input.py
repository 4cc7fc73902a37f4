"""Streams that go on with new data, far-off numbers, strict JSON and exact group functions.
All rows are made up for the tests."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamkit.operators.udf import cogroup_apply, window_apply
from streamkit.plans import chat, counts, messages
from streamkit.sources.tables import stream_table

START = datetime.datetime(2026, 11, 2, 8)


def _write(spark, rows, path, schema="seq bigint, arrived timestamp, value string"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _count_rows(low, high):
    epoch = int(START.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
    return [(k, START + datetime.timedelta(seconds=k), f"c{k % 3},{k},{epoch + 1000 * (k - 15 * (k % 7 == 0))}")
            for k in range(low, high)]


@pytest.mark.parametrize("delay", ["0 seconds", "1 hour"])
def test_windows_go_on_after_a_stop(spark, scratch, delay):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    _write(spark, _count_rows(0, 95), f"{feed}/count_lines.parquet")
    counts.stream_tumbling_sum_by_course(spark, feed, work, delay).collect()
    _write(spark, _count_rows(95, 300), f"{feed}/count_lines.parquet")
    got = counts.stream_tumbling_sum_by_course(spark, feed, work, delay).collect()
    expected = counts.tumbling_count_sum_by_course(spark, feed).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in expected} and len(got) == len(expected)
    closed = spark.read.parquet(f"{work}/out")
    assert closed.count() == closed.select("course", "window_start").distinct().count()


def test_lagging_watermark_keeps_what_the_exact_rule_keeps(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    for low in (0, 100):
        _write(spark, _count_rows(low, low + 100), f"{feed}/count_lines.parquet")
        got = counts.stream_event_time_window_sum_native(spark, feed, work).collect()
    kept = {(r.course, r.window_start): r["rows"] for r in got}
    assert len(kept) == len(got)
    for r in counts.late_row_report(spark, feed).collect():
        assert r.kept_rows <= kept.get((r.course, r.window_start), 0) <= r.kept_rows + r.late_rows


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
@pytest.mark.parametrize("single", [False, True])
def test_streams_read_folders_and_files_by_any_path(spark, scratch, prefix, single):
    path = f"{scratch}/count_lines.parquet"
    if single:
        pd.DataFrame({"seq": range(5)}).to_parquet(path)
    else:
        spark.range(5).select(F.col("id").alias("seq")).write.parquet(path)
    query = (stream_table(spark, prefix + scratch, "count_lines").writeStream.format("memory")
             .queryName("read_back").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("read_back").count() == 5


def test_marker_counts_refuse_lines_that_come_too_late(spark, scratch):
    feed, path = f"{scratch}/feed", f"{scratch}/feed/text_lines.parquet"
    words = ["a", "b", "print", "c", "print", "print"]
    rows = [(k, START, w) for k, w in enumerate(words)]
    for part in (rows[3:], rows[:3]):  # files out of order within one run
        _write(spark, part, path)
    got = chat.resumable_marker_count(spark, feed, f"{scratch}/work").collect()
    assert {(r.marker_seq, r.total) for r in got} == {(2, 2), (4, 1), (5, 0)}
    _write(spark, [(9, START, "d"), (10, START, "print")], path)
    got = chat.resumable_marker_count(spark, feed, f"{scratch}/work").collect()
    assert (10, 1) in {(r.marker_seq, r.total) for r in got}
    _write(spark, [(7, START, "late")], path)
    with pytest.raises(Exception, match="needs its input in order"):
        chat.resumable_marker_count(spark, feed, f"{scratch}/work", retries=0)


def test_extreme_times_and_empty_feeds(spark, scratch):
    far = [(k, START, f"c,1,{t}") for k, t in enumerate((-2**63, 2**63 - 1, 5, 2**63 - 1))]
    _write(spark, far, f"{scratch}/far/count_lines.parquet")
    assert [r.event_time is None for r in counts.ingest_count_lines(
        spark, f"{scratch}/far").orderBy("seq").collect()] == [True, True, False, True]
    for job in (counts.watermark_assignment, counts.event_time_window_sum, counts.event_time_sliding_sum,
                counts.late_row_report):
        assert job(spark, f"{scratch}/far").count()
    _write(spark, [], f"{scratch}/none/count_lines.parquet")
    assert counts.ingest_count_lines(spark, f"{scratch}/none").count() == 0


def test_posts_are_whole_documents_with_full_dates(spark, scratch):
    values = ['{"id":1,"created_at":"2020-01-02T03:04:05Z"}', '{"id":2} trailing', '{"id":3,"created_at":"12:30"}',
              '{"id":4,"created_at":2020}', "[1]", "5", "no", '{"user":{"location":"Oslo"}}', '{} , {}', ""]
    _write(spark, [(k, START, v) for k, v in enumerate(values)], f"{scratch}/messages.parquet")
    typed = {r.seq: r for r in messages.json_feed_ingest(spark, scratch).collect()}
    assert set(typed) == {0, 2, 3, 7}
    assert [typed[k].created_at is None for k in (0, 2, 3)] == [False, True, True]
    found = {r.seq: r.location for r in messages.message_locations(spark, scratch).collect()}
    assert found == {0: "unknown", 2: "unknown", 3: "unknown", 4: "unknown", 5: "unknown", 7: "Oslo"}


def test_group_functions_get_exact_ordered_rows(spark):
    big = 2**53
    left = spark.createDataFrame([(None if k % 2 else "a", big + k, START) for k in range(100)],
                                 "name string, id bigint, ts timestamp")
    right = spark.createDataFrame([("b", 1, START)], "name string, other bigint, ts timestamp")
    ids = cogroup_apply(left, right, ["name"], "ts", "10 seconds", lambda key, a, b: a[["id"]], "id bigint")
    assert {r.id for r in ids.collect()} == {big + k for k in range(100)}
    joined = window_apply(left, ["name"], [], lambda rows: pd.DataFrame({"ids": [rows["id"].tolist()]}),
                          "ids array<bigint>", order=["id"])
    assert all(r.ids == sorted(r.ids) and len(r.ids) == 50 for r in joined.collect())

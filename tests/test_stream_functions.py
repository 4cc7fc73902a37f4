"""Streams give the batch jobs' rows, however they are cut into batches or stopped.
All lines are made up for the tests."""

import collections

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamkit.plans import chat, counts, courses, signups, work
from streamkit.sources.tables import stream_table
from streamkit.streaming.carried import resend_step, run_carried
from streamkit.streaming.functions import KeyedProcessor, reduce_step, run_processor, window_step

from .compare import diff
from .tables import CHAT_SCHEMA, LINE_SCHEMA, WORK_SCHEMA, at, utc

EPOCH_MS = 1_793_606_400_000


def _feed(spark, base, name, parts, schema=LINE_SCHEMA):
    """One file for each part, in order."""
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def _cut(rows, *ends):
    return [rows[a:b] for a, b in zip((0, *ends), (*ends, len(rows)))]


def _timed(n):
    """Counts whose event time mostly rises, with late rows, bad fields and times in microseconds."""
    rows = []
    for k in range(n):
        ms = EPOCH_MS + 700 * k - (k % 9 == 0) * 25_000
        rows.append((k, at(k), f"c{k % 3},{'x' if k % 11 == 0 else k},{'?' if k % 13 == 0 else ms}"))
    return rows


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_exact_windows_over_any_cut(spark, scratch, files_per_batch):
    first, second = f"{scratch}/feed", f"{scratch}/work"
    parts = _cut(_timed(160), 1, 2, 50, 110)
    _feed(spark, first, "count_lines", parts[:3])
    counts.stream_event_time_window_sum_exact(spark, first, second, files_per_batch).collect()
    _feed(spark, first, "count_lines", parts[3:])           # the stream goes on where it stopped
    found = counts.stream_event_time_window_sum_exact(spark, first, second, files_per_batch).collect()
    assert diff(found, counts.event_time_window_sum(spark, first).collect()) == ""
    put_out = spark.read.parquet(f"{second}/out")
    assert put_out.count() == put_out.select("course", "window_start_ms").distinct().count() > 0


def test_times_by_mistake_in_microseconds(spark, scratch):
    """The year 55840 closes all windows of today; nothing fails."""
    rows = [(0, at(0), f"a,1,{EPOCH_MS}"), (1, at(1), f"a,2,{EPOCH_MS * 1000}"), (2, at(2), f"a,4,{EPOCH_MS}"),
            (3, at(3), f"a,8,{2 ** 63 - 1}")]
    _feed(spark, scratch, "count_lines", _cut(rows, 2))
    exact = counts.stream_event_time_window_sum_exact(spark, scratch, f"{scratch}/exact", 1)
    assert exact.filter("window_start < '2100-01-01'").select("total").collect() == [(1,)]
    native = counts.stream_event_time_window_sum_native(spark, scratch, f"{scratch}/native")
    assert native.filter("window_start < '2100-01-01'").first()["total"] in (1, 5)
    assert native.count() == 2


def test_exact_windows_refuse_lines_that_come_too_late(spark, scratch):
    rows = _timed(20)
    _feed(spark, scratch, "count_lines", [rows[10:]])
    counts.stream_event_time_window_sum_exact(spark, scratch, f"{scratch}/work").collect()
    _feed(spark, scratch, "count_lines", [rows[:10]])
    with pytest.raises(Exception, match="needs its input in order"):
        counts.stream_event_time_window_sum_exact(spark, scratch, f"{scratch}/work")


def _course_rows(n):
    return [(k, at(k), f"c,{k % 7}.5,{'data' if k % 3 else 'web'}" if k % 10 else "bad") for k in range(n)]


def test_running_reduce_over_any_cut(spark, scratch):
    parts = _cut(_course_rows(90), 1, 30, 31)
    _feed(spark, scratch, "course_lines", parts[:2])
    courses.stream_keyed_running_reduce(spark, scratch, f"{scratch}/work", 1).collect()
    _feed(spark, scratch, "course_lines", parts[2:])
    found = courses.stream_keyed_running_reduce(spark, scratch, f"{scratch}/work", 1).collect()
    expected, state = [], {}
    for seq, _, value in _course_rows(90):
        if value != "bad":
            _, length, area = value.split(",")
            total, n = state.get(area, (0.0, 0))
            state[area] = total + float(length), n + 1
            expected.append((seq, area, *state[area]))
    assert diff(found, expected) == ""


def test_a_reduce_that_is_not_associative(spark, scratch):
    """Each result halves the one before: only the order of single rows gives it."""
    rows = [(k, at(k), str(k * k)) for k in range(40)]
    _feed(spark, scratch, "lines", _cut(rows, 7, 8, 30))
    stream = (stream_table(spark, scratch, "lines", 1)
              .select("seq", F.when(F.col("seq") % 4 != 0, F.col("seq") % 2).alias("key"), F.col("value").cast("double").alias("x")))
    step = reduce_step(["key"], "seq", ["x"], lambda result, row: (result[0] / 2 + row[0],), "result double")
    run_carried(stream, step, f"{scratch}/out", f"{scratch}/state", f"{scratch}/checkpoint", order="seq")
    expected, state = [], {}
    for seq, _, value in rows:
        key = seq % 2 if seq % 4 else None
        state[key] = state[key] / 2 + float(value) if key in state else float(value)
        expected.append((key, seq, state[key]))
    assert diff(spark.read.parquet(f"{scratch}/out").select("key", "seq", "result").collect(), expected) == ""


def test_windows_reach_their_function_whole(spark, scratch):
    rows = [(k, at(k), f"c{k % 2},{'US' if k % 3 else 'NL'},1") for k in range(33)]
    parts = _cut(rows, 3, 4, 12, 13)
    _feed(spark, scratch, "signup_lines", parts[:2])
    assert signups.stream_window_apply(spark, scratch, f"{scratch}/work", 1).collect() == []
    _feed(spark, scratch, "signup_lines", parts[2:])
    found = signups.stream_window_apply(spark, scratch, f"{scratch}/work", 1).collect()
    assert len(found) == 6
    assert diff(found, signups.window_apply_udf(spark, scratch).collect()) == ""


def test_windows_of_each_key_keep_their_order(spark, scratch):
    rows = [(k, at(k), "ab"[k % 5 == 0]) for k in range(50)]
    _feed(spark, scratch, "lines", _cut(rows[::-1], 0)[1:])                 # one file, backwards
    _feed(spark, scratch, "lines", [[(k + 50, t, v) for k, t, v in rows]])
    collected = lambda rows: pd.DataFrame({"value": [rows["value"].iloc[0]], "no": [rows["window_no"].iloc[0]],
                                           "seqs": [rows["seq"].tolist()]})
    step = window_step(["value"], "seq", 4, [], collected, "value string, no long, seqs array<long>")
    run_carried(stream_table(spark, scratch, "lines", 1).select("seq", "value"), step, f"{scratch}/out",
                f"{scratch}/state", f"{scratch}/checkpoint")
    expected = []
    for value in "ab":
        mine = [k for k in range(100) if "ab"[k % 50 % 5 == 0] == value]
        expected += [(value, no, mine[4 * no:4 * no + 4]) for no in range(len(mine) // 4)]
    assert diff(spark.read.parquet(f"{scratch}/out").drop("batch_id").collect(), expected) == ""


@pytest.mark.parametrize("delay", [0, 3600])
def test_groups_of_two_streams(spark, scratch, delay):
    """Groups with one side only, and groups that a stop cuts in two."""
    rows = [(k, at(3 * k), "hours" if k % 5 < 3 else "produced", f"{'abcd'[k % 4]},{k % 6}") for k in range(100)]
    rows[50] = (50, at(150), "hours", "only hours,2")
    parts = _cut(rows, 5, 33, 34)
    _feed(spark, scratch, "work_lines", parts[:2], WORK_SCHEMA)
    work.stream_cogroup_apply(spark, scratch, f"{scratch}/work", 1, delay).collect()
    _feed(spark, scratch, "work_lines", parts[2:], WORK_SCHEMA)
    found = work.stream_cogroup_apply(spark, scratch, f"{scratch}/work", 1, delay).collect()
    expected = work.cogroup_apply_udf(spark, scratch).select("employee", "window_start", "ratio").collect()
    assert ("only hours", utc(150), 0.0) in {tuple(row) for row in found}
    assert diff(found, expected) == ""


def test_a_row_for_a_finished_group_stops_the_stream(spark, scratch):
    rows = [(k, at(10 * k), side, "a,1") for k in range(20) for side in ("hours", "produced")]
    _feed(spark, scratch, "work_lines", [rows], WORK_SCHEMA)
    work.stream_cogroup_apply(spark, scratch, f"{scratch}/work", delay_seconds=0).collect()
    _feed(spark, scratch, "work_lines", [[(99, at(5), "hours", "a,1")]], WORK_SCHEMA)
    with pytest.raises(Exception, match="use a longer delay"):
        work.stream_cogroup_apply(spark, scratch, f"{scratch}/work", delay_seconds=0)


class Seen(KeyedProcessor):
    """For each row, how often its word came before, and how many rows a call was given."""

    state_schema = "counts map<string,bigint>, last array<string>"
    output_schema = "room string, seq bigint, before bigint, given bigint"

    def initial_state(self):
        return {}, []

    def process(self, key, rows, state):
        counts = collections.Counter(dict(state[0]))
        before = []
        for word in rows["value"]:
            before.append(counts[word])
            counts[word] += 1
        out = pd.DataFrame({"room": key[0], "seq": rows["seq"], "before": before, "given": len(rows)})
        return out, (dict(counts), rows["value"].tolist()[-1:])


def test_processors_get_a_busy_key_in_pieces(spark, scratch):
    rows = [(k, at(k), None if k % 10 == 9 else "busy" if k % 10 else "quiet", f"w{k * k % 7}") for k in range(400)]
    _feed(spark, scratch, "text_lines", _cut(rows, 150, 151), CHAT_SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        stream = stream_table(spark, scratch, "text_lines", 1).select("channel", "seq", "value")
        found = run_processor(stream, ["channel"], "seq", Seen(), f"{scratch}/work").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected, counts_of = [], collections.Counter()
    for seq, _, room, word in rows:
        expected.append((room, seq, counts_of[room, word]))
        counts_of[room, word] += 1
    assert diff([tuple(row)[:3] for row in found], expected) == ""
    assert max(row.given for row in found) <= 20


def test_marker_processor_goes_on_after_a_stop(spark, scratch):
    rows = [(k, at(k), f"r{k % 2}", "print" if k % 9 == 5 else "hi") for k in range(100)]
    parts = _cut(rows, 40)
    for part in parts:
        _feed(spark, scratch, "text_lines", [part], CHAT_SCHEMA)
        found = chat.stateful_flat_map_udf(spark, scratch, f"{scratch}/work").collect()
    assert diff(found, chat.marker_total_count_by_channel(spark, scratch).collect()) == ""


def test_resent_lines_over_any_cut(spark, scratch):
    minutes = [0, 50, 100, 180, 181, 182, 183, 184]
    values = ["a,1,5"] * 4 + ["a,1", "a,1", "", "A,1,5"]
    rows = [(k, at(60 * m), v) for k, (m, v) in enumerate(zip(minutes, values))]
    for part in _cut(rows, 1, 2, 5):
        _feed(spark, scratch, "count_lines", [part])
        found = counts.stream_drop_resent_lines(spark, scratch, f"{scratch}/work").collect()
    assert sorted(row.seq for row in found) == [0, 3, 4, 5, 6, 7]


SENT_SCHEMA = "seq bigint, arrived timestamp, sent string"


def test_finding_resent_lines_first_takes_only_totals(spark, monkeypatch):
    """What a batch needs to know before it is written neither moves its rows nor makes their digests."""
    batch = spark.createDataFrame([(k, at(k), f"v{k % 9}") for k in range(50)], SENT_SCHEMA)
    plans, first = [], type(batch).first

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return first(df)

    monkeypatch.setattr(type(batch), "first", noted)
    resend_step("sent", "seq", "arrived", 10, 60)(batch, None)
    assert plans and not [plan for plan in plans if "hashpartitioning" in plan or "sha2" in plan]


def test_keys_are_forgotten_by_the_latest_time_of_any(spark, scratch):
    """Also where times run back, a time is missing or a number comes twice."""
    parts = [[(0, at(0), "old"), (1, at(100), "a"), (2, at(130), "b"), (3, at(20), "back"), (3, at(20), "back"), (4, at(60), None)],
             [(5, at(125), "a"), (6, at(5), "old"), (7, at(25), "back"), (8, at(131), None), (9, None, "b")],
             [(10, at(132), "b"), (11, at(133), "a"), (12, at(200), "c")]]
    step, prev, passed = resend_step("sent", "seq", "arrived", 30, 60), None, []
    for k, part in enumerate(parts):
        out, state = step(spark.createDataFrame(part, SENT_SCHEMA), prev)
        passed.append(sorted(row.seq for row in out.collect()))
        state.write.parquet(f"{scratch}/{k}")
        prev = spark.read.parquet(f"{scratch}/{k}")
    # "old" and "back" were forgotten, more than 60 s before "b"; without that, 6 and 7 would be dropped.
    assert passed == [[0, 1, 2, 3, 4], [6, 7, 8], [10, 12]]

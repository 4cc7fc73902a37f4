"""Small hand-checked cases for every job family, odd rows included."""

from __future__ import annotations

import datetime
import math

import pytest

from streamkit.functions.text import is_double, is_int, split_fields, trim_ws
from streamkit.plans import (
    chat, counts, courses, graph, laps, messages, numbers, quotes, signups, specialities, work,
)

from .tables import CHAT_SCHEMA, LINE_SCHEMA, WORK_SCHEMA, at, lines, utc, write_tables


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_split_fields_follows_java_split(spark):
    df = spark.createDataFrame([("",), (",",), ("a,b,,",), ("a,,b",), (",a",), (None,)], "v string")
    got = [r.f for r in df.select(split_fields("v", ",").alias("f")).collect()]
    assert got == [[""], [], ["a", "b"], ["a", "", "b"], ["", "a"], None]


def test_number_grammar(spark):
    ok = ["12.5", "1e10", "Infinity", "-Infinity", "NaN", "+NaN", "0x1p3", "1d", "2f", "1.", ".5",
          "007", "-0", "1e3D", "0x1.8p1f", "99999999999999999999"]
    bad = ["infinity", "nan", "1,5", "", "x", "1e", "0x1", "--1", "1 2", "Inf", "0x.p1"]
    df = spark.createDataFrame([(v,) for v in ok + bad], "v string")
    got = dict((r.v, r.d) for r in df.select("v", is_double("v").alias("d")).collect())
    assert [v for v in ok if not got[v]] == []
    assert [v for v in bad if got[v]] == []


def test_integer_grammar(spark):
    df = spark.createDataFrame([("+5",), ("-0",), ("007",), ("2147483648",), ("1.0",), (" 5",), ("",)], "v string")
    got = [r.i for r in df.select(is_int("v").alias("i")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_trim_removes_control_characters(spark):
    df = spark.createDataFrame([("\t\x00 a b\n\x1f",)], "v string")
    assert df.select(trim_ws("v").alias("t")).first().t == "a b"


@pytest.fixture()
def base(spark, scratch):
    """Made-up feed tables covering the worked examples and odd lines."""
    course_values = ["course,length,area", "t,4.9,2", "a,4.0,data", "b,2.0,data", "c,5.0,web",
                     "d,6.0,data", "", "x,4,5,data", "e,n/a,data", "f,NaN,cloud", "g, 1e1 ,cloud",
                     "h,4,5", "Java,10,x", "java,5,x", "SQL,3,x"]
    count_values = ["a,1,1000", "a,2,500", "b,4,9999", "a,8,5000", "a,16,12000", "a,32,11000",
                    "b,64,25000", "a,128,19000", "c,3.0,5", "c,3", "", "d,x,20000"]
    chat_values = ["b", "A", " a ", "print", "c", "a", "PRINT", "print", "d", "Hello", "abc",
                   " ab ", "12.5", "42", "1e10", "infinity", "Infinity", "apple", "Apple", " ant",
                   "", "To be,  or -- Café_1!", "print\t", "printer"]
    return write_tables(spark, scratch, {
        "course_lines": (lines(course_values), LINE_SCHEMA),
        "count_lines": (lines(["a,1", "a,2", "b,5", "a,4", "a,8", "zz", "a,x"],
                              [0, 3, 4, 7, 12, 1, 2]), LINE_SCHEMA),
        "signup_lines": (lines(["x,US,9", "y,US,1", "x,IN,1", "x,US,1", "y,us,1"] + ["z,DE,1"] * 5
                               + ["x,US,1", "bad", "q, US ,x"]), LINE_SCHEMA),
        "speciality_lines": (lines(["ann, java\tscala", "bo,java\t\tsql\t", "cy", "di,",
                                    "ed,java", "fy ,  "]), LINE_SCHEMA),
        "lap_lines": (lines(["ann 30", "bo 25", "ann 28", "ann 31", "ann  27", " ann 26", "ann 25 min",
                             "ann\t24", "ann DNF", "bo 24.5 "]), LINE_SCHEMA),
        "text_lines": ([(i, at(i), "room-1", v) for i, v in enumerate(chat_values)], CHAT_SCHEMA),
        "number_lines": (lines(["1 2 3", "2 4", "2 4", "32", "17", "30", "27", "-5", " 1", "1  2", "x",
                                "2 4 ", "", "4"], [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15]),
                         LINE_SCHEMA),
        "work_lines": ([(0, at(0), "hours", "ann,4"), (1, at(1), "hours", "ann,4"),
                        (2, at(2), "hours", "bo,5"), (3, at(3), "hours", "di,0"),
                        (4, at(4), "produced", "ann,16"), (5, at(5), "produced", "cy,3"),
                        (6, at(6), "produced", "ed;4"), (7, at(7), "hours", "emp,4h")], WORK_SCHEMA),
        "_timed": (lines(count_values), LINE_SCHEMA),
        "messages": (lines(['{"user":{"location":"Bern"}}', '{"user":{"location":null}}', '{"user":{}}',
                            "{}", '{"user":', '{"delete":{"id":1}}', '{"user":{"location":""}}',
                            '{"user":"x"}']), LINE_SCHEMA),
        "vertex_lines": ([("1|ann|10",), ("2|bob|20",), ("2|bob|20",), ("x|bad|1",), ("3|cy",),
                          (" 4|d|1",), ("5|e|3.5",), ("6||7",)], "value string"),
        "edge_lines": ([("1,2,5",), ("2,9,1",), ("1,x,1",), ("7,8,1",), ("1, 2,3",), ("1,2,",),
                        ("6,6,2",), ("1,2,5",)], "value string"),
    })


def test_running_avg_course_length(spark, base):
    got = rows_of(courses.running_avg_course_length(spark, base), "seq", "area", "running_avg")
    data = [(s, a, v) for s, a, v in got if a in ("2", "data", "web")]
    assert data == [(1, "2", 4.9), (2, "data", 4.0), (3, "data", 3.0), (4, "web", 5.0), (5, "data", 4.0)]
    cloud = [v for _, a, v in got if a == "cloud"]
    assert len(cloud) == 2 and all(math.isnan(v) for v in cloud)  # NaN sticks
    assert (7, "5", 4.0) in got  # further fields are ignored


def test_batch_average_and_totals(spark, base):
    avg = dict(rows_of(courses.batch_avg_course_length(spark, base), "area", "avg_length"))
    assert avg["2"] == 4.9 and avg["data"] == 4.0 and avg["web"] == 5.0 and math.isnan(avg["cloud"])
    totals = dict(rows_of(courses.course_length_totals(spark, base), "course", "total_length"))
    assert totals["java"] == 15.0 and totals["sql"] == 3.0


def test_course_field_initials(spark, base):
    got = dict(rows_of(courses.course_field_initials(spark, base), "seq", "initials"))
    assert got[0] == "cla" and got[6] == "" and got[10] == "g c"


def test_ingest_quarantines_the_rest(spark, base, scratch):
    out = f"{scratch}/ingest_courses"
    valid = courses.ingest_course_lines(spark, base, out=out)
    quarantine = spark.read.parquet(out).filter("status = 'quarantine'")
    assert valid.count() + quarantine.count() == 15
    assert sorted(r.seq for r in quarantine.collect()) == [0, 6, 8]
    assert quarantine.filter("seq = 8").first().value == "e,n/a,data"


def test_strict_lap_lines(spark, base):
    got = rows_of(laps.running_best_lap(spark, base), "seq", "runner", "best_minutes")
    assert got == [(0, "ann", 30.0), (1, "bo", 25.0), (2, "ann", 28.0), (3, "ann", 28.0), (9, "bo", 24.5)]


def test_speciality_jobs(spark, base):
    got = rows_of(specialities.speciality_explode(spark, base), "seq", "pos", "item")
    assert got == [(0, 0, "java"), (0, 1, "scala"), (1, 0, "java"), (1, 1, ""), (1, 2, "sql"),
                   (4, 0, "java"), (5, 0, "")]
    run = rows_of(specialities.running_speciality_counts(spark, base), "seq", "pos", "running_count")
    assert [c for s, p, c in run if (s, p) in [(0, 0), (1, 0), (4, 0)]] == [1, 2, 3]
    ext = rows_of(specialities.speciality_extraction(spark, base), "seq", "specialities")
    assert ext[-1] == (5, "")
    udtf = rows_of(specialities.udtf_flat_map_specialities(spark, base), "seq", "pos", "item")
    assert udtf == got


def test_count_windows(spark, base):
    glob = rows_of(counts.tumbling_count_sum_global(spark, base), "window_start", "total")
    assert glob == [(utc(0), 12), (utc(10), 8)]
    by = rows_of(counts.tumbling_count_sum_by_course(spark, base), "course", "window_start", "total")
    assert by == [("a", utc(0), 7), ("a", utc(10), 8), ("b", utc(0), 5)]
    sl = rows_of(counts.sliding_count_sum_by_course(spark, base), "course", "window_start", "total")
    assert sl == [("a", utc(-20), 7), ("a", utc(-10), 15), ("a", utc(0), 15), ("a", utc(10), 8),
                  ("b", utc(-20), 5), ("b", utc(-10), 5), ("b", utc(0), 5)]
    ses = rows_of(counts.session_count_sum_by_course(spark, base, rows_per_bucket=2),
                  "course", "window_start", "window_end", "total")
    assert ses == [("a", utc(0), utc(6), 3), ("a", utc(7), utc(10), 4), ("a", utc(12), utc(15), 8),
                   ("b", utc(4), utc(7), 5)]
    blocks = rows_of(counts.count_window_sum_by_course(spark, base), "course", "window_no", "total")
    assert blocks == [("a", 0, 7)]


def test_event_time_rules(spark, base, scratch):
    timed = write_tables(spark, f"{scratch}/timed", {
        "count_lines": (spark.read.parquet(f"{base}/_timed.parquet").collect(), LINE_SCHEMA)})
    wm = rows_of(counts.watermark_assignment(spark, timed, rows_per_bucket=3),
                 "seq", "out_of_order", "late")
    # Timed rows with a bad count still carry event time: seq 8 and 11 are out of order.
    assert [s for s, o, _ in wm if o] == [1, 3, 5, 7, 8, 11]
    assert [s for s, _, late in wm if late] == [3, 7]
    assert {8, 11} <= {s for s, _, _ in wm} and 9 not in {s for s, _, _ in wm}
    sums = rows_of(counts.event_time_window_sum(spark, timed), "course", "window_start", "total")
    epoch = datetime.datetime(1970, 1, 1)
    assert [(c, int((w - epoch).total_seconds() * 1000), t) for c, w, t in sums] == [
        ("a", 0, 3), ("a", 10000, 48), ("b", 0, 4), ("b", 20000, 64)]
    report = rows_of(counts.late_row_report(spark, timed), "course", "kept_rows", "late_rows",
                     "late_total", "out_of_order_kept")
    assert sorted(report) == [("a", 2, 1, 8, 1), ("a", 2, 1, 128, 1), ("b", 1, 0, 0, 0), ("b", 1, 0, 0, 0)]


def test_signup_jobs(spark, base):
    totals = rows_of(signups.signup_totals_by_course_country(spark, base), "course", "country", "total", "lines")
    assert ("x", "US", 11, 3) in totals and ("y", "us", 1, 1) in totals
    hist = rows_of(signups.us_signup_count_window_histogram(spark, base, rows_per_bucket=4),
                   "window_no", "counts")
    assert hist == [(0, {"x": 2, "y": 1}), (1, {})]
    assert rows_of(signups.window_apply_udf(spark, base), "window_no", "counts") == hist


def test_marker_jobs(spark, base):
    words = rows_of(chat.marker_total_count(spark, base), "marker_seq", "total")
    assert words[:3] == [(3, 3), (6, 2), (7, 0)]
    cum = dict(rows_of(chat.marker_word_counts(spark, base, rows_per_bucket=3), "marker_seq", "counts"))
    assert cum[3] == {"a": 2, "b": 1}
    assert cum[6] == {"a": 3, "b": 1, "c": 1, "print": 1}
    assert cum[7] == {"a": 3, "b": 1, "c": 1, "print": 2}
    reset = dict(rows_of(chat.marker_word_counts_reset(spark, base), "marker_seq", "counts"))
    assert reset[3] == {"a": 2, "b": 1} and reset[6] == {"a": 1, "c": 1} and reset[7] == {}
    distinct = dict(rows_of(chat.marker_distinct_words(spark, base), "marker_seq", "words"))
    assert distinct[3] == ["b", "a"] and distinct[6] == ["c", "a"] and distinct[7] == []
    assert 22 in distinct and 23 not in distinct  # "print<TAB>" is a marker, "printer" is not


def test_text_jobs(spark, base, scratch):
    text = [c for _, c in rows_of(chat.chained_text_cleaning(spark, base), "seq", "cleaned")]
    assert {"hello", "ab", "infinity"} <= set(text) and "abc" not in text
    nums = [c for _, c in rows_of(chat.chained_numeric_cleaning(spark, base), "seq", "cleaned")]
    assert nums == ["12.5", "1e10", "infinity"]
    routes = dict(rows_of(chat.split_route_a_words(spark, base, out=f"{scratch}/routes"), "seq", "route"))
    assert routes[17] == "Awords" and routes[18] == "Others" and routes[19] == "Others"
    tokens = dict(rows_of(chat.word_tokens_to_text(spark, base, out=f"{scratch}/tok"), "seq", "rendered"))
    assert tokens[21] == "(to,1), (be,1), (or,1), (,1), (caf1,1)" and tokens[20] == ""
    written = [r.value for r in spark.read.text(f"{scratch}/tok").collect()]
    assert sorted(written) == sorted(tokens.values())


def test_number_jobs(spark, base):
    sp = rows_of(numbers.union_line_sum_product(spark, base), "seq", "op", "result")
    assert (1, "Product", 8.0) in sp and (1, "Sum", 6.0) in sp
    assert {s for s, _, _ in sp} == {0, 1, 2, 3, 4, 5, 6, 7, 11, 13}
    joined = rows_of(numbers.window_join_line_sum_product(spark, base), "line", "sum", "product")
    assert joined.count(("2 4", 6.0, 8.0)) == 4 and joined.count(("1 2 3", 6.0, 6.0)) == 1
    it = rows_of(numbers.iterate_to_multiple_of_four(spark, base), "start", "result", "iterations")
    assert [r for r in it if r[0] in (32, 17, 30, 27, -5)] == sorted(
        [(32, 32, 0), (17, 16, 1), (30, 28, 2), (27, 24, 3), (-5, -8, 3)])


def test_work_jobs(spark, base):
    ratios = {e: r for e, _, _, r in rows_of(work.productivity_totals(spark, base),
                                              "employee", "hours", "produced", "ratio")}
    assert ratios["ann"] == 2.0 and ratios["bo"] == 0.0 and ratios["cy"] == math.inf
    assert math.isnan(ratios["di"]) and "ed;4" not in ratios and "emp" not in ratios
    windowed = rows_of(work.productivity_cogroup_ratio(spark, base), "employee", "ratio")
    udf = rows_of(work.cogroup_apply_udf(spark, base), "employee", "ratio")
    assert str(windowed) == str(udf)
    comap = rows_of(work.comap_tagged_union(spark, base), "origin", "seq", "name", "amount")
    assert ("left", 0, "ann", 30.0) in comap and ("right", 5, "cy", 3.0) in comap


def test_message_locations(spark, base):
    got = [loc for _, loc in rows_of(messages.message_locations(spark, base), "seq", "location")]
    assert got == ["Bern", "unknown", "unknown", "unknown", "unknown", "", "unknown"]


def test_graph_jobs(spark, base):
    c = graph.graph_vertex_edge_counts(spark, base).first()
    assert (c.n_vertices, c.n_edges) == (4, 5)
    deg = rows_of(graph.vertex_degrees(spark, base), "id", "out_degree", "in_degree")
    assert deg == [(1, 2, 0), (2, 1, 2), (6, 1, 1)]
    dang = rows_of(graph.dangling_edges(spark, base), "src", "dst", "missing")
    assert dang == [(2, 9, "dst"), (7, 8, "both")]


def test_quote_polls(spark, scratch):
    polls = [(1, "Z", 0, at(0), 10.0, 9.0), (2, "Z", 1, at(30), None, None), (3, "Z", 1, at(31), 11.0, 9.0),
             (4, "Z", 2, at(65), 12.0, None), (5, "Z", 3, at(70), 13.0, 9.0), (6, "Z", 3, at(71), 14.0, 9.0)]
    base = write_tables(spark, scratch, {"quote_polls": (
        polls, "poll_id bigint, symbol string, poll_no bigint, polled timestamp, price double, prev_close double")})
    got = rows_of(quotes.quote_feed_ingest(spark, base, max_polls=3), "poll_no", "price")
    assert got == [(0, 10.0), (1, 11.0)]
    win = rows_of(quotes.quote_window_avg_price(spark, base), "window_start", "polls", "avg_price")
    assert win == [(utc(0), 2, 10.5), (utc(60), 1, 13.0)]

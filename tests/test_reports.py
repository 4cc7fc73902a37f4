"""Jobs over several feeds and over posts, on hand-made and on whole tables.
All lines are made up for the tests."""

import json

import pytest

from streamkit.plans import messages, reports
from streamkit.sources.tables import read_table

from .compare import diff
from .conftest import data_dir
from .tables import LINE_SCHEMA, at, lines, utc, write_tables


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_enrolments_take_the_record_of_their_time(spark, scratch):
    write_tables(spark, scratch, {
        "course_lines": ([(1, at(10), "java,4,web"), (2, at(20), "Java,5,data"), (3, at(20), "JAVA,6,ops"),
                          (4, at(30), "java,x,none"), (5, at(10), "go,1,web")], LINE_SCHEMA),
        "count_lines": (lines(["java,1", "java,2", "Java ,3", "java,4", "rust,5", "java,no"],
                              [9, 10, 20, 99, 50, 50]), LINE_SCHEMA)})
    expected = [(0, "java", 1, None, None), (1, "java", 2, "web", 4.0), (2, "java", 3, "ops", 6.0),
                (3, "java", 4, "ops", 6.0), (4, "rust", 5, None, None)]
    for rows_per_bucket in (None, 2):
        assert _rows(reports.enrolments_with_course_record(spark, scratch, rows_per_bucket)) == expected


def test_scans_in_many_pieces_give_the_same_reports(spark):
    base = data_dir("odd")
    for job in (reports.enrolments_with_course_record, reports.hourly_area_report, reports.course_record_history):
        assert diff(job(spark, base, 700).collect(), job(spark, base).collect()) == ""


def test_hourly_report_counts_resent_lines_once(spark, scratch):
    write_tables(spark, scratch, {
        "course_lines": ([(1, at(100), "java,4,web")], LINE_SCHEMA),
        "count_lines": (lines(["java,1,5", "java,2,5", "java,1,5", "go,7,1", "java,3,x"], [50, 150, 200, 4000, 0]),
                        LINE_SCHEMA)})
    assert _rows(reports.hourly_area_report(spark, scratch)) == [
        ("unknown", utc(0), 1, 1), ("unknown", utc(3600), 7, 1), ("web", utc(0), 2, 1)]


def test_activity_of_courses_in_only_one_feed(spark, scratch):
    write_tables(spark, scratch, {
        "course_lines": (lines(["a,1,web", "A,2,data", "b,NaN,ops"]), LINE_SCHEMA),
        "count_lines": (lines(["a,5", "C,2", "c,-3", "a,5"]), LINE_SCHEMA),
        "signup_lines": (lines(["d,US,1", "a,US,2", "a,2"]), LINE_SCHEMA)})
    found = {row.course: tuple(row)[1:] for row in reports.course_activity_report(spark, scratch).collect()}
    assert str(found.pop("b")) == "('ops', nan, 0, 0)"
    assert found == {"a": ("data", 2.0, 10, 2), "c": (None, None, -1, 0), "d": (None, None, 0, 1)}


def test_history_starts_a_version_at_every_change(spark, scratch):
    values = ["a,4,web", "a,4,web", "b,NaN,x", "a,5,web", "b,NaN,x", "a,4,web"]
    write_tables(spark, scratch, {"course_lines": (lines(values), LINE_SCHEMA)})
    found = [(r.course, r.version, str(r.length), r.valid_from, r.valid_to, r.records)
             for r in reports.course_record_history(spark, scratch, 2).orderBy("course", "version").collect()]
    assert found == [("a", 1, "4.0", utc(0), utc(3), 2), ("a", 2, "5.0", utc(3), utc(5), 1),
                     ("a", 3, "4.0", utc(5), None, 1), ("b", 1, "nan", utc(2), None, 2)]


def _live_posts(rows):
    """Posts that are up, from plain Python."""
    posts, withdrawn = {}, set()
    whole = lambda x: isinstance(x, int) and not isinstance(x, bool) and -2 ** 63 <= x < 2 ** 63
    for seq, value in sorted(rows):
        try:
            doc = json.loads(value)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        inside = lambda *path: _at(doc, path)
        if whole(doc.get("id")):
            text, place = doc.get("text"), inside("user", "location")
            posts.setdefault(doc["id"], []).append(
                (seq, text if isinstance(text, str) else None, place if isinstance(place, str) else "unknown"))
        if whole(inside("delete", "status", "id")):
            withdrawn.add(inside("delete", "status", "id"))
    return sorted(((key, *found[-1], len(found)) for key, found in posts.items() if key not in withdrawn), key=str)


def _at(doc, path):
    for name in path:
        doc = doc.get(name) if isinstance(doc, dict) else None
    return doc


def test_notices_withdraw_posts_that_come_later(spark, scratch):
    notice = '{"delete":{"status":{"id":%d}}}'
    values = ['{"id":1,"text":"a"}', '{"id":2,"text":"b"}', '{"id":2,"text":7,"user":{"location":"Oslo"}}', notice % 1,
              '{"id":1,"text":"again"}', notice % 3, '{"id":3}', '{"id":4,"delete":{"status":{"id":2}}', '{"id":"5"}',
              '{"id":6,"delete":{"status":{"id":8}},"user":null}', '{"id":8}', "[1]", '{"id":9.0}', notice % 99]
    write_tables(spark, scratch, {"messages": (lines(values), LINE_SCHEMA)})
    found = _rows(messages.live_posts(spark, scratch))
    assert found == [(2, 2, None, "Oslo", 2), (6, 9, None, "unknown", 1)]
    assert found == _live_posts(enumerate(values))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_posts_of_whole_tables(spark, scale):
    rows = read_table(spark, data_dir(scale), "messages").select("seq", "value").collect()
    assert _rows(messages.live_posts(spark, data_dir(scale))) == _live_posts(rows)

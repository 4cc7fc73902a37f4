"""Ingest jobs: typed rows plus quarantined lines account for every input line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamkit.operators.parsing import COURSE_LINE, parse_delimited
from streamkit.plans import counts, courses, laps, messages, signups, work

from .conftest import data_dir

INGESTS = [
    (counts.ingest_count_lines, "count_lines"), (signups.ingest_signup_lines, "signup_lines"),
    (courses.ingest_course_lines, "course_lines"), (work.ingest_work_lines, "work_lines"),
    (laps.ingest_lap_lines, "lap_lines"), (messages.json_feed_ingest, "messages"),
]


@pytest.mark.parametrize("job,feed", INGESTS, ids=[f for _, f in INGESTS])
def test_valid_plus_quarantined_equals_input(spark, scratch, job, feed):
    base = data_dir("sf0.01")
    out = f"{scratch}/{feed}"
    valid = job(spark, base, out=out)
    table = spark.read.parquet(out)
    quarantine = table.filter("status = 'quarantine'")
    raw = spark.read.parquet(f"{base}/{feed}.parquet")
    assert valid.count() + quarantine.count() == raw.count()
    # Quarantined lines keep their seq and raw text; no line lands on both sides.
    assert quarantine.filter(F.col("value").isNull() | F.col("seq").isNull()).count() == 0
    assert valid.select("seq").intersect(quarantine.select("seq")).count() == 0
    back = quarantine.join(raw.select("seq", F.col("value").alias("raw")), "seq")
    assert back.filter(F.col("value") != F.col("raw")).count() == 0


def test_fail_mode_raises_on_an_invalid_line(spark):
    good = spark.createDataFrame([(0, "a,1.5,web")], "seq long, value string")
    assert parse_delimited(good, COURSE_LINE, on_error="fail").count() == 1
    bad = spark.createDataFrame([(0, "a,1.5,web"), (1, "b,x,web")], "seq long, value string")
    with pytest.raises(Exception, match="invalid line: b,x,web"):
        parse_delimited(bad, COURSE_LINE, on_error="fail").collect()

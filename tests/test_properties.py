"""Properties of the core operators on generated inputs, against brute force."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamkit.functions.text import split_fields
from streamkit.operators.running import running_aggregate
from streamkit.plans import counts, courses

from .conftest import data_dir

FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def java_split(value: str, sep: str) -> list[str]:
    """String.split with limit 0: split at every separator, drop trailing empty fields."""
    if value == "":
        return [""]
    parts = value.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@FAST
@given(st.lists(st.text(alphabet=",ab \t", max_size=8), min_size=1, max_size=20))
def test_split_fields_matches_java_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.f for r in df.select(split_fields("v", ",").alias("f")).collect()]
    assert got == [java_split(v, ",") for v in values]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.integers(-50, 50).map(float), st.just(float("nan")))),
    min_size=1, max_size=60)


@FAST
@given(rows_strategy, st.integers(1, 7), st.booleans())
def test_running_aggregate_matches_brute_force(spark, rows, per_bucket, inclusive):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v double")
    got = running_aggregate(df, ["k"], ["seq"], {"s": ("sum", "v"), "n": ("count", "v"),
                                                 "lo": ("min", "v"), "hi": ("max", "v")},
                            inclusive=inclusive, rows_per_bucket=per_bucket).collect()
    by_seq = {r.seq: r for r in got}
    assert len(by_seq) == len(data)
    for seq, k, _ in data:
        frame = [v for s2, k2, v in data if k2 == k and (s2 <= seq if inclusive else s2 < seq)]
        r = by_seq[seq]
        assert r.n == len(frame)
        if not frame:
            assert r.s is None and r.lo is None and r.hi is None
            continue
        total = sum(frame)
        assert (math.isnan(r.s) and math.isnan(total)) or math.isclose(r.s, total, abs_tol=1e-9)
        nan = any(math.isnan(v) for v in frame)
        numbers = [v for v in frame if not math.isnan(v)]
        assert r.lo == min(numbers) if numbers else math.isnan(r.lo)
        assert math.isnan(r.hi) if nan else r.hi == max(frame)


def test_last_running_mean_is_the_batch_mean(spark):
    base = data_dir("sf0.01")
    running = courses.running_avg_course_length(spark, base, rows_per_bucket=300)
    last = running.groupBy("area").agg(F.max_by("running_avg", "seq").alias("last"))
    batch = courses.batch_avg_course_length(spark, base)
    rows = last.join(batch, "area").collect()
    assert len(rows) == batch.count()
    for r in rows:
        assert (math.isnan(r["last"]) and math.isnan(r.avg_length)) or math.isclose(r["last"], r.avg_length)


def test_sliding_windows_count_every_row_three_times(spark):
    base = data_dir("sf0.01")
    sliding = counts.sliding_count_sum_by_course(spark, base).agg(F.sum("total")).first()[0]
    tumbling = counts.tumbling_count_sum_by_course(spark, base).agg(F.sum("total")).first()[0]
    assert sliding == 3 * tumbling


def test_iteration_equals_closed_form(spark):
    from streamkit.plans import numbers
    got = numbers.iterate_to_multiple_of_four(spark, data_dir("sf0.01")).collect()
    assert got and all(r.result == r.start - (r.start % 4 + 4) % 4 and r.iterations == (r.start % 4 + 4) % 4
                       for r in got)


def test_late_lag_report_matches_brute_force(spark):
    base = data_dir("sf0.01")
    report = {r.course: r for r in counts.late_row_lag_by_course(spark, base).collect()}
    flagged = counts.flagged_timed_counts(spark, base).filter("valid AND late").select(
        "course", (F.col("watermark_ms") - F.col("event_ms")).alias("lag")).collect()
    lags: dict[str, list[int]] = {}
    for r in flagged:
        lags.setdefault(r.course, []).append(r.lag)
    assert set(report) == set(lags)
    for course, values in lags.items():
        values.sort()
        r = report[course]
        assert r.late_rows == len(values) and r.max_lag_ms == values[-1]
        assert r.p50_lag_ms in values and r.p95_lag_ms in values
        assert abs(values.index(r.p50_lag_ms) - 0.5 * (len(values) - 1)) <= 0.02 * len(values) + 1

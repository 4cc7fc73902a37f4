"""Jobs over the enrolment count feed (``course,n,epoch_ms`` lines).

Arrival-time jobs window on ``arrived``; event-time jobs take field 2 as event
time and decide lateness against the per-row watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators import eventtime as et
from streamkit.operators.parsing import (
    COUNT_LINE, TIMED_COUNT_LINE, TIMED_LINE, VALID, parse_delimited, write_ingest,
)
from streamkit.operators.windows import count_window_sum, session_sum, sliding_sum, tumbling_sum
from streamkit.plans.sizing import seq_buckets
from streamkit.session import job_dir
from streamkit.sinks.files import read_batches
from streamkit.sources.tables import read_table, stream_table
from streamkit.streaming.carried import resend_step, run_carried
from streamkit.streaming.eventtime import exact_window_sums, watermarked_window_sums

WINDOW_MS = 10_000
# Arrival-time streams close a window once arrivals are this far past its end.
ARRIVAL_DELAY = "1 hour"


def count_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "count_lines").select("seq", "arrived", "value")


def valid_counts(lines: DataFrame) -> DataFrame:
    """Rows ``seq, arrived, course, n`` of lines with a course and a 32-bit count."""
    return parse_delimited(lines, COUNT_LINE)


def timed_counts(lines: DataFrame) -> DataFrame:
    """Timed rows (field 2 an epoch-ms integer): ``seq, course, n, event_ms, valid``.

    ``valid`` marks rows whose field 1 is also a 32-bit count; ``n`` is null otherwise.
    """
    timed = parse_delimited(lines.select("seq", "value"), TIMED_LINE)
    return timed.withColumn("valid", F.col("n").isNotNull())


def ingest_count_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed count rows with event time; invalid lines quarantined with seq and line."""
    flagged = parse_delimited(count_lines(spark, base).drop("arrived"), TIMED_COUNT_LINE, on_error="quarantine")
    flagged = flagged.withColumn("event_time", et.timestamp_of("event_ms"))
    result = write_ingest(flagged, out or job_dir(spark, "ingest_count_lines"),
                          typed=["seq", "course", "n", "event_time"], raw=["seq", "value"])
    return result.valid


def tumbling_count_sum_global(spark: SparkSession, base: str) -> DataFrame:
    """Total count per 10-second arrival window, all courses together."""
    return tumbling_sum(valid_counts(count_lines(spark, base)), [], "n", "arrived", "10 seconds")


def tumbling_count_sum_by_course(spark: SparkSession, base: str) -> DataFrame:
    """Total count per course per 10-second arrival window."""
    return tumbling_sum(valid_counts(count_lines(spark, base)), ["course"], "n", "arrived", "10 seconds")


def sliding_count_sum_by_course(spark: SparkSession, base: str) -> DataFrame:
    """Total count per course over 30-second arrival windows starting every 10 seconds."""
    return sliding_sum(valid_counts(count_lines(spark, base)), ["course"], "n", "arrived",
                       "30 seconds", "10 seconds")


def session_count_sum_by_course(spark: SparkSession, base: str,
                                rows_per_bucket: int | None = None) -> DataFrame:
    """Total count per course per burst of arrivals (3-second gap)."""
    lines = count_lines(spark, base)
    buckets = seq_buckets(spark, base, "count_lines", rows_per_bucket, order=F.unix_micros("arrived"))
    return session_sum(valid_counts(lines), ["course"], "n", "arrived", 3.0, buckets=buckets)


def count_window_sum_by_course(spark: SparkSession, base: str,
                               rows_per_bucket: int | None = None) -> DataFrame:
    """Sum of each block of three consecutive counts per course."""
    lines = count_lines(spark, base)
    return count_window_sum(valid_counts(lines), ["course"], "n", ["seq"], 3,
                            buckets=seq_buckets(spark, base, "count_lines", rows_per_bucket))


def watermarked(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Timed rows with the watermark each one sees."""
    lines = count_lines(spark, base)
    return et.assign_watermarks(timed_counts(lines), buckets=seq_buckets(spark, base, "count_lines", rows_per_bucket))


def flagged_timed_counts(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Timed rows with their watermark and 10-second window flags."""
    return et.flag_late(watermarked(spark, base, rows_per_bucket), WINDOW_MS, valid="valid")


def watermark_assignment(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Each timed line with event time, the watermark it sees and out-of-order / late flags."""
    flagged = flagged_timed_counts(spark, base, rows_per_bucket)
    return flagged.select("seq", et.timestamp_of("event_ms").alias("event_time"),
                          et.timestamp_of("watermark_ms").alias("watermark"),
                          "out_of_order", "late")


def event_time_window_sum(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Count per course per 10-second event-time window, late rows dropped."""
    flagged = flagged_timed_counts(spark, base, rows_per_bucket).filter("valid")
    return et.event_time_window_sum(flagged, ["course"], "n", WINDOW_MS)


def late_row_report(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Kept, late and kept-out-of-order rows and totals per course and event-time window."""
    flagged = flagged_timed_counts(spark, base, rows_per_bucket).filter("valid")
    return et.late_row_report(flagged, ["course"], "n")


def event_time_sliding_sum(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """30-second event-time windows every 10 seconds, each judging lateness on its own."""
    timed = watermarked(spark, base, rows_per_bucket).filter("valid")
    return et.event_time_sliding_sum(timed, ["course"], "n", 30_000, 10_000)


def stream_tumbling_sum_by_course(spark: SparkSession, base: str, work: str | None = None,
                                  delay: str = ARRIVAL_DELAY) -> DataFrame:
    """Streaming count per course per 10-second arrival window.

    A window is appended once arrivals are ``delay`` past its end; the result adds the windows
    still open. Starting again with the same ``work`` goes on.
    """
    stream = stream_table(spark, base, "count_lines").select("arrived", "value")
    return watermarked_window_sums(valid_counts(stream), ["course"], "n", "arrived", "10 seconds", delay,
                                   work or job_dir(spark, "stream_tumbling_sum_by_course")).drop("rows")


def stream_event_time_window_sum_native(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Streaming event-time window sums under Spark's watermark, the latest event time of earlier
    micro-batches. It advances only between batches, so it keeps every row that the per-row rule
    keeps and possibly some that it drops. The feed must come in order of ``seq``."""
    timed = timed_counts(stream_table(spark, base, "count_lines")).filter("valid")
    # Windows at the very ends of time would overflow.
    inside = F.col("event_ms").between(WINDOW_MS - et.LAST_MS, et.LAST_MS - WINDOW_MS)
    stream = timed.select("course", "n", F.when(inside, et.timestamp_of("event_ms")).alias("event_time"))
    return watermarked_window_sums(stream, ["course"], "n", "event_time", "10 seconds", "0 seconds",
                                   work or job_dir(spark, "stream_event_time_window_sum_native"))


def stream_event_time_window_sum_exact(spark: SparkSession, base: str, work: str | None = None,
                                       files_per_batch: int | None = None) -> DataFrame:
    """Streaming event-time window sums whose watermark advances after every row, so that exactly the
    late rows are dropped, however the stream is cut into batches or stopped."""
    stream = timed_counts(stream_table(spark, base, "count_lines", files_per_batch))
    return exact_window_sums(stream, ["course"], "n", WINDOW_MS,
                             work or job_dir(spark, "stream_event_time_window_sum_exact"))


def stream_drop_resent_lines(spark: SparkSession, base: str, work: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """The enrolment feed without the lines that its source sent again within an hour. Lines
    without an event time always pass: equal ones may be different enrolments."""
    work = work or job_dir(spark, "stream_drop_resent_lines")
    lines = stream_table(spark, base, "count_lines", files_per_batch).select("seq", "arrived", "value")
    timed = parse_delimited(lines, TIMED_LINE, on_error="quarantine")
    keyed = timed.select("seq", "arrived", "value", F.when(F.col(VALID), F.col("value")).alias("sent"))
    run_carried(keyed, resend_step("sent", "seq", "arrived", 3600, 2 * 86_400), f"{work}/out", f"{work}/state",
                f"{work}/checkpoint", order="seq")
    return read_batches(spark, f"{work}/out").select("seq", "arrived", "value")


def late_row_lag_by_course(spark: SparkSession, base: str,
                           rows_per_bucket: int | None = None) -> DataFrame:
    """Per course, how far behind the watermark its late rows arrive.

    ``late_rows``, and the lag (watermark minus event time, in ms) as maximum and
    approximate median and 95th percentile. The percentiles come from a mergeable
    sketch (``percentile_approx``), so a busy course never gathers its lags in
    one place. Useful for choosing a watermark delay.
    """
    late = flagged_timed_counts(spark, base, rows_per_bucket).filter("valid AND late")
    lag = F.col("watermark_ms") - F.col("event_ms")
    return late.groupBy("course").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max(lag).alias("max_lag_ms"),
        F.percentile_approx(lag, 0.5, 10_000).alias("p50_lag_ms"),
        F.percentile_approx(lag, 0.95, 10_000).alias("p95_lag_ms"))

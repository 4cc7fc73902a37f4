"""Event time: per-row watermarks, late-row rules and event-time windows.

The watermark a row sees is the largest event time among timed rows that arrived
before it (smaller ``seq``), over all keys; the first row sees none. It is an
exclusive running max in arrival order, computed with the bucketed prefix scan, so
no single task ever orders the whole feed. A valid row is late, and dropped from a
window, when that window's end minus 1 ms is at or below the row's watermark.

Event times stay epoch milliseconds (``bigint``) until output, so window maths is
exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.running import running_aggregate

# Timestamps count microseconds in 64 bits.
LAST_MS = (2**63 - 1) // 1000


def window_start_ms(ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms`` (floor division);
    null where that lies below the smallest 64-bit number."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.try_subtract(m, F.pmod(m, F.lit(size_ms)))


def timestamp_of(ms: str | Column) -> Column:
    """Timestamp at ``ms`` since the epoch; null outside the range that timestamps have."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.when(m.between(-LAST_MS, LAST_MS), F.timestamp_millis(m))


def assign_watermarks(df: DataFrame, event_ms: str = "event_ms", order: str = "seq",
                      out: str = "watermark_ms", **kw) -> DataFrame:
    """Add the watermark each row sees (null for the first row)."""
    return running_aggregate(df, [], [order], {out: ("max", event_ms)}, inclusive=False, **kw)


def flag_late(df: DataFrame, size_ms: int, event_ms: str = "event_ms",
              watermark_ms: str = "watermark_ms", valid: str | Column | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``out_of_order`` and ``late`` flags.

    ``out_of_order``: event time below the watermark. ``late``: valid and the row's
    tumbling window (``size_ms``) closed at or before the watermark.
    """
    wm = F.col(watermark_ms)
    start = window_start_ms(event_ms, size_ms)
    valid_c = F.lit(True) if valid is None else F.col(valid) if isinstance(valid, str) else valid
    return (df.withColumn("window_start_ms", start)
            .withColumn("out_of_order", F.coalesce(F.col(event_ms) < wm, F.lit(False)))
            .withColumn("late", F.coalesce(valid_c & (F.try_add(start, F.lit(size_ms - 1)) <= wm), F.lit(False))))


def event_time_window_sum(flagged: DataFrame, keys: list[str], value: str,
                          size_ms: int, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key and event-time window over rows that are not late.

    ``flagged`` holds valid rows only, as produced by :func:`flag_late`.
    """
    return (flagged.filter(~F.col("late"))
            .groupBy(*keys, "window_start_ms")
            .agg(F.sum(F.col(value).cast("long")).alias(out))
            .select(*keys, timestamp_of("window_start_ms").alias("window_start"),
                    timestamp_of(F.try_add(F.col("window_start_ms"), F.lit(size_ms))).alias("window_end"), out))


def late_row_report(flagged: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key and window: kept and late rows and totals, and kept out-of-order rows."""
    kept, late = ~F.col("late"), F.col("late")
    v = F.col(value).cast("long")
    return (flagged.groupBy(*keys, "window_start_ms").agg(
        F.count_if(kept).cast("long").alias("kept_rows"),
        F.coalesce(F.sum(F.when(kept, v)), F.lit(0)).cast("long").alias("kept_total"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, v)), F.lit(0)).cast("long").alias("late_total"),
        F.count_if(kept & F.col("out_of_order")).cast("long").alias("out_of_order_kept"))
        .select(*keys, timestamp_of("window_start_ms").alias("window_start"),
                "kept_rows", "kept_total", "late_rows", "late_total", "out_of_order_kept"))


def event_time_sliding_sum(df: DataFrame, keys: list[str], value: str, size_ms: int,
                           slide_ms: int, event_ms: str = "event_ms",
                           watermark_ms: str = "watermark_ms", out: str = "total") -> DataFrame:
    """Sliding event-time sums where each window decides lateness on its own: a row is
    left out of a window that had closed (end - 1 ms <= watermark) yet counts in later ones.
    """
    n = -(-size_ms // slide_ms)
    last_start = window_start_ms(event_ms, slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                         lambda i: F.try_subtract(last_start, i.cast("long") * slide_ms))
    exploded = df.select(*keys, value, event_ms, watermark_ms,
                         F.explode(starts).alias("window_start_ms"))
    last_ms = F.try_add(F.col("window_start_ms"), F.lit(size_ms - 1))
    counted = exploded.filter(
        F.coalesce(last_ms >= F.col(event_ms), F.lit(True))
        & F.coalesce(last_ms > F.col(watermark_ms), F.lit(True)))
    return (counted.groupBy(*keys, "window_start_ms")
            .agg(F.sum(F.col(value).cast("long")).alias(out))
            .select(*keys, timestamp_of("window_start_ms").alias("window_start"),
                    timestamp_of(F.try_add(F.col("window_start_ms"), F.lit(size_ms))).alias("window_end"), out))

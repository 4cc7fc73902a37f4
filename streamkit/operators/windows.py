"""Time, session and count windows.

Time windows are half-open ``[start, end)`` and aligned to the Unix epoch; a
window without rows emits nothing. Tumbling and sliding windows use Spark's
``window`` (partial aggregation before the shuffle; works on streams with a
watermark). Sessions and count windows number rows with the bucketed prefix scan,
so a hot key is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.running import plan_buckets, running_aggregate


def _bounds(w: str = "window") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def windowed_sum(df: DataFrame, keys: list[str], value: str, ts: str, size: str,
                 slide: str | None = None, out: str = "total") -> DataFrame:
    """Sum of ``value`` (as 64-bit) per key and time window of ``size`` every ``slide``.

    Without ``slide`` the windows tumble; with it each row lands in size/slide windows.
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.groupBy(*keys, win.alias("window"))
            .agg(F.sum(F.col(value).cast("long")).alias(out))
            .select(*keys, *_bounds(), out))


def tumbling_sum(df, keys, value, ts, size, out="total"):
    """Tumbling-window sum per key (``keys=[]`` for the whole feed)."""
    return windowed_sum(df, keys, value, ts, size, None, out)


def sliding_sum(df, keys, value, ts, size, slide, out="total"):
    """Sliding-window sum per key."""
    return windowed_sum(df, keys, value, ts, size, slide, out)


def windowed_count(df: DataFrame, keys: list[str], ts: str, size: str,
                   out: str = "count") -> DataFrame:
    """Rows per key and tumbling window."""
    return (df.groupBy(*keys, F.window(ts, size).alias("window"))
            .agg(F.count(F.lit(1)).alias(out)).select(*keys, *_bounds(), out))


def session_sum(df: DataFrame, keys: list[str], value: str, ts: str, gap_seconds: float,
                out: str = "total", **kw) -> DataFrame:
    """Sum per key and burst of activity: a burst ends when the next row of the key
    comes more than ``gap_seconds`` after the previous one (exactly the gap still joins).

    Output window is ``[first ts, last ts + gap)``. The previous arrival of each row is
    the running max of earlier arrivals; a new session starts where the gap exceeds
    the limit; session numbers are a running count of starts. Both steps run on the
    bucketed prefix scan, so one busy key is still split across tasks.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    rows = df.select(*keys, F.col(value).alias("_v"), F.unix_micros(F.col(ts)).alias("_us"))
    if "buckets" not in kw:
        # Plan once; both scans order by the same column.
        kw["buckets"] = plan_buckets(rows.select("_us"), "_us", kw.pop("rows_per_bucket", None))
    prev = running_aggregate(rows, keys, ["_us"], {"_prev": ("max", "_us")}, inclusive=False, **kw)
    starts = prev.withColumn("_start", (F.col("_prev").isNull()
                                        | ((F.col("_us") - F.col("_prev")) > gap_us)).cast("int"))
    numbered = running_aggregate(starts, keys, ["_us"], {"_session": ("sum", "_start")}, **kw)
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"),
                 F.sum(F.col("_v").cast("long")).alias(out))
            .select(*keys, F.timestamp_micros("_lo").alias("window_start"),
                    F.timestamp_micros(F.col("_hi") + gap_us).alias("window_end"), out))


def count_window_numbers(df: DataFrame, keys: list[str], order: list[str], size: int,
                         **kw) -> DataFrame:
    """Add ``window_no``: rows numbered 0, 1, ... per key in ``order``, divided by ``size``."""
    numbered = running_aggregate(df, keys, order, {"_rn": ("count", F.lit(1))}, **kw)
    return numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / size).cast("long")).drop("_rn")


def count_window_sum(df: DataFrame, keys: list[str], value: str, order: list[str],
                     size: int, out: str = "total", **kw) -> DataFrame:
    """Sum of each block of ``size`` consecutive rows per key; incomplete blocks emit nothing."""
    blocks = count_window_numbers(df, keys, order, size, **kw)
    return (blocks.groupBy(*keys, "window_no")
            .agg(F.sum(F.col(value).cast("long")).alias(out), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") == size).select(*keys, "window_no", out))


def count_window_histogram(df: DataFrame, item: str, where: Column, order: list[str],
                           size: int, keys: list[str] | None = None, **kw) -> DataFrame:
    """Per complete block of ``size`` rows, a map from ``item`` to its rows matching
    ``where``. Rows not matching still fill the block; a block may give an empty map.

    Each block holds exactly ``size`` rows, so the per-block list is bounded.
    """
    keys = keys or []
    blocks = count_window_numbers(df, keys, order, size, **kw)
    agg = (blocks.groupBy(*keys, "window_no")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.collect_list(F.when(F.coalesce(where, F.lit(False)), F.col(item))).alias("_hits"))
           .filter(F.col("_n") == size))
    counts = F.map_from_entries(F.transform(
        F.array_distinct("_hits"),
        lambda k: F.struct(k.alias("key"),
                           F.size(F.filter("_hits", lambda x: x == k)).cast("long").alias("value"))))
    return agg.select(*keys, "window_no", counts.alias("counts"))

"""Event-time windows over streams: with a watermark per row, or with Spark's watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.operators.eventtime import assign_watermarks, flag_late, timestamp_of
from streamkit.sinks.files import append_files
from streamkit.streaming.carried import Step, last_state, run_carried


def exact_window_step(keys: list[str], value: str, size_ms: int, event_ms: str = "event_ms",
                      order: str = "seq", valid: str = "valid") -> Step:
    """Sum of ``value`` per key and window over the rows that are not late, where every row
    sees the largest event time of all rows before it.

    Within a batch that watermark comes from the prefix scan; what earlier batches have seen raises
    it. State: the open windows, and the largest event time so far (``seen_ms``). A window is put out
    as soon as that time closes it: every later row for it would be late.
    """
    group = [*keys, "window_start_ms"]

    def step(batch: DataFrame, prev: DataFrame | None):
        before = prev.agg(F.max("seen_ms")).first()[0] if prev is not None else None
        seen = F.lit(before).cast("long")
        marked = assign_watermarks(batch, event_ms, order).withColumn("watermark_ms", F.greatest("watermark_ms", seen))
        kept = (flag_late(marked, size_ms, event_ms, valid=valid).filter(F.col(valid) & ~F.col("late"))
                .select(*group, F.col(value).cast("long").alias("total")))
        if prev is not None:
            kept = kept.unionByName(prev.filter("total IS NOT NULL").select(*group, "total"))
        sums = kept.groupBy(*group).agg(F.sum("total").alias("total"))
        latest = batch.agg(F.greatest(F.max(event_ms), seen).alias("seen_ms"))
        now = latest.first()[0]
        closed = F.coalesce(F.try_add(F.col("window_start_ms"), F.lit(size_ms - 1)) <= F.lit(now).cast("long"), F.lit(False))
        return sums.filter(closed), sums.filter(~closed).unionByName(latest, allowMissingColumns=True)

    return step


def exact_window_sums(stream: DataFrame, keys: list[str], value: str, size_ms: int, work: str) -> DataFrame:
    """Run :func:`exact_window_step` over ``stream`` (timed rows, in order of ``seq``) until it is drained: every
    window's total so far, open ones included. A row that comes after later ones stops the stream."""
    spark = stream.sparkSession
    run_carried(stream, exact_window_step(keys, value, size_ms), f"{work}/out", f"{work}/state",
                f"{work}/checkpoint", order="seq")
    still_open = last_state(spark, f"{work}/state").filter("total IS NOT NULL").drop("seen_ms")
    return spark.read.parquet(f"{work}/out").drop("batch_id").unionByName(still_open).select(
        *keys, timestamp_of("window_start_ms").alias("window_start"),
        timestamp_of(F.try_add(F.col("window_start_ms"), F.lit(size_ms))).alias("window_end"), "total")


def watermarked_window_sums(stream: DataFrame, keys: list[str], value: str, time: str, size: str,
                            delay: str, work: str) -> DataFrame:
    """Row count and sum of ``value`` per key and window of ``time``, under Spark's watermark.

    A window is appended to ``work/out`` once the latest ``time`` of earlier micro-batches is ``delay``
    past its end; rows that come for it later are dropped. The result adds the windows that
    are still open when the input is drained, read from the query's state store.
    """
    spark = stream.sparkSession
    sums = (stream.withWatermark(time, delay).groupBy(*keys, F.window(time, size).alias("window"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(value).cast("long")).alias("total")))
    columns = [*keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
               "rows", "total"]
    append_files(sums.select(*columns), f"{work}/out", f"{work}/checkpoint")
    states = spark.read.format("statestore").load(f"{work}/checkpoint")
    still_open = states.select("key.*", F.col("value.count").alias("rows"), F.col("value.sum").alias("total"))
    return spark.read.parquet(f"{work}/out").unionByName(still_open.select(*columns))

"""Event-time operators that need a watermark when they run on a stream.

Tumbling and sliding sums (:mod:`streamkit.operators.windows`) run on streams
unchanged once the input carries a watermark; sessions and windowed joins need
the streaming forms below, whose state Spark drops once the watermark passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.iterate import iterate_until
from streamkit.streaming.runner import available_now, run_until_drained


def stream_session_sum(stream: DataFrame, keys: list[str], value: str, ts: str, gap: str,
                       out: str = "total") -> DataFrame:
    """Sum per key and session (a new session after ``gap`` without rows).

    The input needs a watermark on ``ts``; sessions are emitted in append mode
    once the watermark passes their end. Rows exactly one gap apart join.
    """
    return (stream.groupBy(*keys, F.session_window(ts, gap).alias("w"))
            .agg(F.sum(F.col(value).cast("long")).alias(out))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), out))


def stream_window_join(left: DataFrame, right: DataFrame, keys: list[str], ts: str, size: str,
                       left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Inner equi-join of two watermarked streams on ``keys`` within one tumbling window.

    Both sides carry a watermark on ``ts``; equality on the window lets Spark
    drop each side's buffered rows once the window has closed.
    """
    lw = left.select(*keys, *left_cols, F.window(ts, size).alias("window"))
    rw = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *right_cols,
                      F.window(ts, size).alias("_r_window"))
    cond = F.col("window") == F.col("_r_window")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    return lw.join(rw, cond, "inner").select(F.col("window.start").alias("window_start"), *keys,
                                            *left_cols, *right_cols)


def iterate_stream(stream: DataFrame, step: Callable[[DataFrame], DataFrame],
                   done: Callable[[], Column], out_dir: str, checkpoint: str,
                   max_iter: int = 1000, retries: int = 2) -> int:
    """Run the feedback loop of :func:`iterate_until` on every micro-batch.

    Each batch's finished rows are written to ``out_dir/batch_id=N`` (replaced on
    replay), so restarts neither lose nor repeat rows.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        iterate_until(batch, step, done, max_iter=max_iter).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")

    return run_until_drained(available_now(stream.writeStream.foreachBatch(each), checkpoint),
                             retries=retries)

"""Jobs over recorded price polls (one row per poll attempt)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import ieee_divide
from streamkit.operators.running import running_aggregate
from streamkit.sources.quotes import successful_polls
from streamkit.sources.tables import read_table

MAX_POLLS = 100
DAY_MICROS = 86_400_000_000


def quote_feed_ingest(spark: SparkSession, base: str, max_polls: int = MAX_POLLS) -> DataFrame:
    """Replay the price service: per symbol, polls below ``max_polls``, failed ones skipped."""
    polls = read_table(spark, base, "quote_polls")
    return successful_polls(polls, max_polls).select("symbol", "poll_no", "price", "prev_close")


def quote_window_avg_price(spark: SparkSession, base: str) -> DataFrame:
    """Average price per symbol per one-minute window, each successful poll once."""
    polls = successful_polls(read_table(spark, base, "quote_polls"))
    return (polls.groupBy("symbol", F.window("polled", "60 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("polls"), F.avg("price").alias("avg_price"))
            .select("symbol", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "polls", "avg_price"))


def quote_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Open, high, low and close per symbol and UTC day, with the change against the
    previous close that the day's last poll names."""
    polls = successful_polls(read_table(spark, base, "quote_polls"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("polled") / DAY_MICROS).cast("int"))
    order = F.struct("polled", "poll_no")
    return (polls.groupBy("symbol", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("polls"), F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"), F.max_by("prev_close", order).alias("prev_close"))
            .withColumn("change", ieee_divide(F.col("close") - F.col("prev_close"), F.col("prev_close"))))


# A price this far from the previous close raises an alert.
ALERT_MOVE = 0.05


def quote_move_alerts(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """An alert whenever a symbol's price has moved 5% or more away from its previous close.

    While the price stays on that side, later polls raise no further alert.
    """
    polls = successful_polls(read_table(spark, base, "quote_polls"))
    move = ieee_divide(F.col("price") - F.col("prev_close"), F.col("prev_close"))
    side = (F.when(F.isnan("move"), None).when(F.col("move") >= ALERT_MOVE, "up")
            .when(F.col("move") <= -ALERT_MOVE, "down"))
    moves = polls.withColumn("move", move).withColumn("side", side).withColumn("_poll", F.struct("poll_no", "side"))
    before = running_aggregate(moves, ["symbol"], ["poll_no"], {"_before": ("max", "_poll")}, inclusive=False,
                               rows_per_bucket=rows_per_bucket)
    new = F.col("side").isNotNull() & ~F.col("side").eqNullSafe(F.col("_before.side"))
    return before.filter(new).select("symbol", "poll_no", "polled", "side", "price", "move")

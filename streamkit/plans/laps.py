"""Jobs over the lap-time feed (``runner minutes`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.aggregates import ranking, running_min
from streamkit.operators.parsing import LAP_LINE, parse_delimited, write_ingest
from streamkit.plans.sizing import seq_buckets
from streamkit.session import job_dir
from streamkit.sources.tables import read_table


def lap_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lap_lines").select("seq", "value")


def ingest_lap_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Strict two-field lap rows written to a table; every other line quarantined."""
    flagged = parse_delimited(lap_lines(spark, base), LAP_LINE, on_error="quarantine")
    result = write_ingest(flagged, out or job_dir(spark, "ingest_lap_lines"),
                          typed=["seq", "runner", "minutes"], raw=["seq", "value"])
    return result.valid


def running_best_lap(spark: SparkSession, base: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Best lap so far per runner, emitted for every valid lap line."""
    lines = lap_lines(spark, base)
    laps = parse_delimited(lines, LAP_LINE)
    return running_min(laps, ["runner"], "minutes", ["seq"], out="best_minutes",
                       buckets=seq_buckets(spark, base, "lap_lines", rows_per_bucket)).select(
        "seq", "runner", "best_minutes")


def runner_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All runners with their best lap and the place it gives them; equal bests share a place."""
    best = parse_delimited(lap_lines(spark, base), LAP_LINE).groupBy("runner").agg(
        F.count(F.lit(1)).alias("laps"), F.min("minutes").alias("best_minutes"))
    return ranking(best, "best_minutes").select("runner", "laps", "best_minutes", "place")

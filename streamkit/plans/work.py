"""Jobs over the merged hours / production feed (``employee,amount`` lines)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.combine import connect_comap, ratio_totals, window_cogroup_ratio
from streamkit.operators.parsing import SPACED_PAIR_LINE, WORK_LINE, parse_delimited, write_ingest
from streamkit.operators.udf import cogroup_apply
from streamkit.session import job_dir
from streamkit.sources.tables import read_table, stream_table
from streamkit.streaming.functions import run_cogroup


def work_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "work_lines").select("seq", "arrived", "stream", "value")


def valid_work(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows ``seq, arrived, stream, employee, amount``; other lines skipped."""
    return parse_delimited(work_lines(spark, base), WORK_LINE)


def ingest_work_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed employee amounts written to a table; invalid lines quarantined."""
    flagged = parse_delimited(work_lines(spark, base).drop("arrived"), WORK_LINE, on_error="quarantine")
    result = write_ingest(flagged, out or job_dir(spark, "ingest_work_lines"),
                          typed=["seq", "stream", "employee", "amount"],
                          raw=["seq", "stream", "value"])
    return result.valid


def productivity_totals(spark: SparkSession, base: str) -> DataFrame:
    """Units produced per hour worked per employee over both whole feeds."""
    return ratio_totals(valid_work(spark, base), ["employee"], "stream", "hours", "produced",
                        "amount")


def productivity_cogroup_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Units produced per hour worked per employee and 30-second arrival window."""
    return window_cogroup_ratio(valid_work(spark, base), ["employee"], "stream", "hours",
                                "produced", "amount", "arrived", "30 seconds")


def comap_tagged_union(spark: SparkSession, base: str) -> DataFrame:
    """Lap lines and work lines, each parsed its own way, as one tagged stream."""
    laps = parse_delimited(read_table(spark, base, "lap_lines").select("seq", "value"),
                           SPACED_PAIR_LINE)
    work = parse_delimited(work_lines(spark, base).select("seq", "value"),
                           WORK_LINE).withColumnRenamed("employee", "name")
    cols = [F.col("seq"), F.col("name"), F.col("amount")]
    return connect_comap(laps, work, cols, cols)


def ratio_cogroup(key: tuple, hours: dict[str, np.ndarray], produced: dict[str, np.ndarray]) -> list[tuple]:
    """Co-group function: both feeds' rows of one employee and window to one ratio row."""
    h, p = hours["amount"].sum(), produced["amount"].sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        return [(*key, h, p, p / h)]


def cogroup_apply_udf(spark: SparkSession, base: str) -> DataFrame:
    """Hours and production rows of each employee and 30-second window, co-grouped in Python."""
    work = valid_work(spark, base).select("employee", "arrived", "stream", "amount")
    hours = work.filter(F.col("stream") == "hours")
    produced = work.filter(F.col("stream") == "produced")
    return cogroup_apply(hours, produced, ["employee"], "arrived", "30 seconds", ratio_cogroup,
                         "employee string, window_start timestamp, hours double, "
                         "produced double, ratio double", raw=True)


def stream_cogroup_apply(spark: SparkSession, base: str, work: str | None = None,
                         files_per_batch: int | None = None, delay_seconds: float = 3600.0) -> DataFrame:
    """The hours and production streams of each employee and 30-second window, co-grouped in Python."""
    def stream(name: str) -> DataFrame:
        lines = stream_table(spark, base, "work_lines", files_per_batch).filter(F.col("stream") == name)
        return parse_delimited(lines.select("arrived", "value"), WORK_LINE)

    return run_cogroup(stream("hours"), stream("produced"), ["employee"], "arrived", "30 seconds", ratio_cogroup,
                       "employee string, window_start timestamp, hours double, produced double, ratio double",
                       work or job_dir(spark, "stream_cogroup_apply"), delay_seconds, raw=True
                       ).select("employee", "window_start", "ratio")

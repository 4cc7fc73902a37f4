"""Per-key running and grouped aggregates.

Running aggregates emit one row per input row, in arrival order ``seq``; they run
on the bucketed prefix scan of :mod:`streamkit.operators.running`, so a key holding
a large share of the feed is still spread over many tasks. Grouped aggregates
are plain ``groupBy`` (partial aggregation before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.operators.running import running_aggregate
from streamkit.session import shared_dir


def running_sum(df: DataFrame, keys: list[str], value: str | Column, order: list[str],
                out: str = "running_sum", **kw) -> DataFrame:
    """Running sum of ``value`` per key in arrival order."""
    return running_aggregate(df, keys, order, {out: ("sum", value)}, **kw)


def running_count(df: DataFrame, keys: list[str], order: list[str],
                  out: str = "running_count", **kw) -> DataFrame:
    """Number of rows of the same key at or before each row."""
    return running_aggregate(df, keys, order, {out: ("count", F.lit(1))}, **kw)


def running_min(df: DataFrame, keys: list[str], value: str, order: list[str],
                out: str = "running_min", **kw) -> DataFrame:
    """Smallest ``value`` so far per key (NaN ranks above every number)."""
    return running_aggregate(df, keys, order, {out: ("min", value)}, **kw)


def running_avg(df: DataFrame, keys: list[str], value: str, order: list[str],
                out: str = "running_avg", **kw) -> DataFrame:
    """Running mean: true running sum over running count (IEEE arithmetic)."""
    res = running_aggregate(df, keys, order,
                            {"_rs": ("sum", value), "_rc": ("count", value)}, **kw)
    return res.withColumn(out, F.col("_rs") / F.col("_rc")).drop("_rs", "_rc")


def group_avg(df: DataFrame, keys: list[str], value: str, out: str = "avg") -> DataFrame:
    """One mean per key: sum over count."""
    return df.groupBy(*keys).agg((F.sum(value) / F.count(value)).alias(out))


def group_sum(df: DataFrame, keys: list[str | Column], value: str, out: str = "total") -> DataFrame:
    """One total per key; keys may be expressions such as ``lower(course)``."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def ranking(df: DataFrame, value: str, out: str = "place") -> DataFrame:
    """Add ``out``: 1 plus the number of rows with a smaller ``value``. Equal values share a place.

    Rows are counted per distinct value, and the counts sorted into ranges. Each range adds up its
    own; a table of one row per range tells how many rows lie before it. So no task orders all rows.
    """
    shared_dir(df.sparkSession)
    counts = (df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
              .repartitionByRange("_value").select("*", F.spark_partition_id().alias("_range")).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy("_range").agg(F.sum("_n").alias("_all"))
              .select("_range", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    places = (counts.withColumn("_smaller", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(ranges, "_range")
              .select("_value", (F.col("_before") + F.col("_smaller") + 1).alias(out)))
    return df.join(places, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")

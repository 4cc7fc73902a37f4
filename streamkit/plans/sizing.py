"""Bucket plans for prefix scans, taken from the raw feed.

The order range and row count come from one aggregate directly over the raw
feed's ``seq`` (or time) column: a single-column scan that parses nothing and
shuffles nothing but partial aggregates. Planning from a parsed or derived
DataFrame would recompute that whole lineage instead.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession

from streamkit.operators.running import plan_buckets
from streamkit.sources.tables import read_table


def seq_buckets(spark: SparkSession, base: str, name: str, rows_per_bucket: int | None = None,
                order: Column | None = None):
    """``(low, width, n_buckets)`` over ``seq`` (or the ``order`` expression) of feed ``name``."""
    raw = read_table(spark, base, name, spread=False)
    if order is None:
        return plan_buckets(raw, "seq", rows_per_bucket)
    return plan_buckets(raw.select(order.alias("_o")), "_o", rows_per_bucket)

"""Two-input operators: union, co-map, windowed join and windowed co-group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.functions.text import ieee_divide
from streamkit.operators.running import running_aggregate

# Groups joined with themselves more often than this are spread over tasks
# before their k x k output rows are generated.
HOT_GROUP_ROWS = 64


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def connect_comap(left: DataFrame, right: DataFrame, left_cols: list[Column],
                  right_cols: list[Column], origin: str = "origin") -> DataFrame:
    """Map each input with its own projection to one row type, tagged by origin."""
    return union_streams(left.select(F.lit("left").alias(origin), *left_cols),
                         right.select(F.lit("right").alias(origin), *right_cols))


def window_self_join(df: DataFrame, keys: list[str], ts: str, size: str,
                     carry: list[str]) -> DataFrame:
    """Inner equi-join of ``df`` with itself on ``keys`` inside one tumbling window.

    Rows with equal keys carry equal ``carry`` values (they are functions of the
    key), so the join output is each (key, window) group's row repeated k x k
    times for a group of k rows. It is produced from one aggregate instead of a
    shuffle join: groups are counted, then each group's k left rows are spread by
    hash before each generates its k partners, so a hot group's k^2 rows come
    from many tasks.
    """
    groups = (df.groupBy(*keys, F.window(ts, size).alias("window"))
              .agg(F.count(F.lit(1)).alias("_k"), *[F.first(c).alias(c) for c in carry]))
    small = groups.filter(F.col("_k") <= HOT_GROUP_ROWS).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_k") * F.col("_k"))).alias("_i"))
    hot = (groups.filter(F.col("_k") > HOT_GROUP_ROWS)
           .select("*", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_l"))
           .repartition(*keys, "window", "_l")
           .select("*", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i")).drop("_l"))
    return small.unionByName(hot).select(F.col("window.start").alias("window_start"), *keys, *carry)


def window_join(left: DataFrame, right: DataFrame, keys: list[str], ts: str,
                size: str) -> DataFrame:
    """Inner equi-join of two inputs on ``keys`` within the same tumbling window."""
    lw = left.withColumn("window", F.window(ts, size)).drop(ts)
    rw = right.withColumn("window", F.window(ts, size)).drop(ts)
    return lw.join(rw, [*keys, "window"], "inner")


def window_cogroup_ratio(df: DataFrame, keys: list[str], side: str, left_tag: str,
                         right_tag: str, value: str, ts: str, size: str,
                         names: tuple[str, str] = ("hours", "produced"),
                         out: str = "ratio") -> DataFrame:
    """Per key and window, ``sum(right) / sum(left)`` over a tagged union of both inputs.

    A group fires when either side has rows; a missing side sums to 0.0. The
    ratio keeps IEEE values for a zero divisor. One ``groupBy`` with conditional
    sums replaces the co-group, so partial aggregation happens before the shuffle.
    """
    lname, rname = names
    s = F.col(side)
    agg = df.groupBy(*keys, F.window(ts, size).alias("window")).agg(
        F.sum(F.when(s == left_tag, F.col(value)).otherwise(F.lit(0.0))).alias(lname),
        F.sum(F.when(s == right_tag, F.col(value)).otherwise(F.lit(0.0))).alias(rname))
    return agg.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), lname, rname,
                      ieee_divide(rname, lname).alias(out))


def ratio_totals(df: DataFrame, keys: list[str], side: str, left_tag: str, right_tag: str,
                 value: str, names: tuple[str, str] = ("hours", "produced"),
                 out: str = "ratio") -> DataFrame:
    """Whole-feed version of :func:`window_cogroup_ratio`."""
    lname, rname = names
    s = F.col(side)
    agg = df.groupBy(*keys).agg(
        F.sum(F.when(s == left_tag, F.col(value)).otherwise(F.lit(0.0))).alias(lname),
        F.sum(F.when(s == right_tag, F.col(value)).otherwise(F.lit(0.0))).alias(rname))
    return agg.select(*keys, lname, rname, ieee_divide(rname, lname).alias(out))


def latest_before(rows: DataFrame, records: DataFrame, keys: list[str], time: str, order: str,
                  columns: list[str], buckets: tuple[int, int, int] | None = None) -> DataFrame:
    """Each row of ``rows`` with ``columns`` of the record that was valid at its ``time``.

    That is the record with the same ``keys`` and the latest ``time`` at or before the row's; of
    several at that time the one with the largest ``order``. Without one, the columns are null.

    Rows and records become one table in time order, along which a prefix scan carries the latest
    record. So a busy key is spread over tasks, and rows are never paired with the records of
    their key. ``buckets`` plans the scan over microseconds (see :mod:`streamkit.operators.running`).
    """
    at = F.unix_micros(time).alias("_at")
    record = F.struct(F.col(time).alias("time"), F.col(order).alias("order"), F.struct(*columns).alias("found"))
    found = records.select(*keys, at, F.lit(0).alias("_is_row"), record.alias("_record"))
    asked = rows.select(*keys, at, F.lit(1).alias("_is_row"), F.struct(*rows.columns).alias("_row"))
    merged = found.unionByName(asked, allowMissingColumns=True)
    carried = running_aggregate(merged, keys, ["_at", "_is_row"], {"_latest": ("max", "_record")}, buckets=buckets)
    return carried.filter("_is_row = 1").select("_row.*", *[F.col("_latest.found")[name].alias(name) for name in columns])

"""Running (prefix) aggregates in arrival order that scale past hot keys.

A running aggregate ordered by ``seq`` within a key is a window frame
``ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW``. Partitioning that window by
the key alone sends a hot key (or, with no key, the whole feed) to one task.
:func:`running_aggregate` instead runs a two-level prefix scan:

1. cut the order range into ``buckets`` of about ``rows_per_bucket`` rows;
2. run the window per ``(key, bucket)`` (many tasks, even for one hot key);
3. aggregate each ``(key, bucket)`` to one row and take the exclusive prefix of
   those totals over buckets (a table of at most keys x buckets rows);
4. join the carried prefix, where there is one, back on ``(key, bucket)`` and combine.

Only associative aggregates (sum, count, min, max) are offered, which is what
makes step 4 exact. With a single bucket the plan is the plain window.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Aim for buckets that a single task sorts comfortably in memory.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# The carry table of an unkeyed scan has one small row per bucket; it is
# broadcast up to this many rows (a few MB) and joined by shuffle beyond.
MAX_BROADCAST_BUCKETS = 100_000
BUCKET = "_bucket"
KEY = "_key_of_bucket"

# Aggregates a running frame may use, by name.
AGGREGATES = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
# How bucket totals fold into a carry: sums and counts add up, extrema stay extrema.
_CARRY = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def combine_totals(func: str, carry: Column, local: Column) -> Column:
    """A carried total combined with a later value: sums and counts add, extrema stay."""
    if func == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if func == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if func == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def buckets_for(lo: int, hi: int, n: int, rows_per_bucket: int | None = None) -> tuple[int, int, int]:
    """``(low, width, n_buckets)`` for ``n`` rows whose order values lie in ``[lo, hi]``."""
    if n <= 0 or hi < lo:
        return 0, 1, 1
    n_buckets = max(1, math.ceil(n / (rows_per_bucket or DEFAULT_ROWS_PER_BUCKET)))
    width = max(1, math.ceil((hi - lo + 1) / n_buckets))
    return lo, width, math.ceil((hi - lo + 1) / width)


def plan_buckets(df: DataFrame, order_col: str, rows_per_bucket: int | None = None):
    """Return ``(low, width, n_buckets)`` for cutting ``order_col`` into ranges.

    One aggregate over a single column; three numbers reach the driver. Pass the
    cheapest DataFrame that has the order column (the raw scan, not a parsed or
    derived one), since the aggregate recomputes everything upstream of it.

    Where more than one bucket is needed, a second one finds the range of the middle 98% of
    rows, which sets the width. A few stray order values then can't stretch the buckets until one
    holds nearly everything; they go to the first and last bucket.
    """
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0 or stats["lo"] is None:
        return 0, 1, 1
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    if n > (rows_per_bucket or DEFAULT_ROWS_PER_BUCKET):
        low, high = df.agg(F.percentile_approx(order_col, [0.01, 0.99], 10_000)).first()[0]
        margin = (int(high) - int(low)) // 49
        lo, hi = max(lo, int(low) - margin), min(hi, int(high) + margin)
    return buckets_for(lo, hi, n, rows_per_bucket)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str],
                      aggs: dict[str, tuple[str, str | Column]], *,
                      inclusive: bool = True, rows_per_bucket: int | None = None,
                      buckets: tuple[int, int, int] | None = None) -> DataFrame:
    """Add one running-aggregate column per ``aggs`` entry.

    ``aggs`` maps an output name to ``(func, column)`` with func in sum, count,
    min, max. The frame covers rows of the same ``keys`` ordered by ``order``
    (the first order column must be integral, e.g. ``seq``) up to and including
    the current row, or strictly before it when ``inclusive`` is False (null when
    no such row, or 0 for counts).
    """
    for func, _ in aggs.values():
        if func not in AGGREGATES:
            raise ValueError(f"unsupported running aggregate {func!r}")
    lo, width, n_buckets = buckets or plan_buckets(df, order[0], rows_per_bucket)
    end = Window.currentRow if inclusive else -1
    exprs = {name: (func, F.col(c) if isinstance(c, str) else c) for name, (func, c) in aggs.items()}
    if n_buckets <= 1:
        frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.select("*", *[AGGREGATES[func](c).over(frame).alias(name) for name, (func, c) in exprs.items()])
    bucket = F.floor((F.col(order[0]) - F.lit(lo)) / F.lit(width)).cast("long")
    # A struct of the keys is never null, so the carry joins on plain equality: its rows come to where
    # the window has put the others, which are not shuffled again.
    work = df.select("*", F.struct(*keys).alias(KEY) if keys else F.lit(0).alias(KEY),
                     F.greatest(F.lit(0), F.least(bucket, F.lit(n_buckets - 1))).alias(BUCKET))
    within = Window.partitionBy(KEY, BUCKET).orderBy(*order)
    frame = within.rowsBetween(Window.unboundedPreceding, end)
    cols = [AGGREGATES[func](c).over(frame).alias(f"_l_{name}") for name, (func, c) in exprs.items()]
    local = work.select("*", *cols)
    # Totals are added up before they move, so the rows themselves are shuffled only once, for the window.
    totals = work.groupBy(KEY, BUCKET).agg(*[AGGREGATES[func](c).alias(f"_t_{name}") for name, (func, c) in exprs.items()])
    carry_w = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(KEY, BUCKET, *[
        _CARRY[func](F.col(f"_t_{name}")).over(carry_w).alias(f"_c_{name}") for name, (func, _) in exprs.items()])
    # Nothing is carried into a key's first bucket, and most keys of few rows have no other.
    carry = carry.filter(reduce(or_, [F.col(f"_c_{name}").isNotNull() for name in exprs]))
    if not keys and n_buckets <= MAX_BROADCAST_BUCKETS:
        # One row per bucket: its size is known from the plan above.
        carry = F.broadcast(carry)
    joined = local.join(carry, [KEY, BUCKET], "left")
    return joined.select(*df.columns, *[
        combine_totals(func, F.col(f"_c_{name}"), F.col(f"_l_{name}")).alias(name)
        for name, (func, _) in exprs.items()])

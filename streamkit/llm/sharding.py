"""Shards that all hold the corpus's mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; a row's rank as a
fraction of its source places it among the rows of all sources. Cutting that order
into equal lengths gives every shard its share of each source, to within one row.

No rank is taken over a whole source or table at once: rows fall into buckets by
hash (then by fraction), ranks are taken within a bucket, and the rows of the
buckets before it are added from a table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000


def _ranked(rows: DataFrame, group: list[str], bucket: str, order: list[Column]) -> DataFrame:
    """Add ``_rank`` (from 0) within ``group``, whose rows are ordered by ``bucket`` first,
    and ``_total``, the rows of the group. Group columns are not null."""
    keys = [*group, bucket]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(bucket)
    offsets = counts.select(
        *keys, (F.sum("_n").over(before) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_total"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.withColumn("_inside", inside).join(offsets, keys)
            .withColumn("_rank", F.col("_before") + F.col("_inside") - 1)
            .drop("_before", "_inside"))


def interleave_shards(docs: DataFrame, shards: int = 8, seed: int = 17,
                      stratum: str = "source") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0).

    Shard sizes differ by one row at most. Rows without a stratum form one of their
    own; repeated rows count each. ``docs`` needs ``doc_id``; its columns travel with
    the rows, so leave out what the caller does not need. Input columns named
    ``shard`` or ``slot`` are replaced. The result is the same on every run, except
    that wholly equal rows may trade places.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.count()
    buckets = total // BUCKET_ROWS + 1
    packed = docs.select(
        F.struct(*names).alias("_row"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"),
        F.col(stratum).isNull().alias("_none"),
        F.xxhash64(F.lit(seed), *names).alias("_mix"), F.col("doc_id").alias("_id"))
    packed = packed.withColumn("_bucket", F.shiftrightunsigned("_mix", 32) * buckets / 2.0**32)
    packed = packed.withColumn("_bucket", F.floor("_bucket"))
    # Buckets follow the unsigned hash; within one, any fixed order does.
    ranked = _ranked(packed, ["_stratum", "_none"], "_bucket", [F.col("_mix"), F.col("_id")])
    placed = ranked.select(
        "_row", "_mix", "_id", "_stratum", F.lit(0).alias("_all"),
        ((F.col("_rank") + 0.5) / F.col("_total")).alias("_fraction"))
    placed = placed.withColumn("_bucket", F.floor(F.col("_fraction") * buckets))
    order = [F.col("_fraction"), F.col("_mix"), F.col("_stratum"), F.col("_id")]
    cut = _ranked(placed, ["_all"], "_bucket", order)
    cut = cut.withColumn("shard", F.expr(f"_rank * {int(shards)} div _total").cast("int"))
    start = F.expr(f"(shard * _total + {int(shards) - 1}) div {int(shards)}")
    return cut.select("_row.*", "shard", (F.col("_rank") - start).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard, rows in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

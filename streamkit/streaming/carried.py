"""Streams whose state is a small table carried from micro-batch to micro-batch.

Each micro-batch is an ordinary DataFrame, so it runs through the batch
operators (bucketed prefix scans and all): no key and no micro-batch is ever
funnelled through one task. What a batch needs from the past (per key: open
counts, running sums) is a table with one row per key, written next to the
batch's output under the batch id. A replayed batch reads the same previous
state and overwrites its own output and state, so results are exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.markers import Segments, mark_segments, marker_word_counts
from streamkit.operators.running import AGGREGATES, combine_totals, running_aggregate
from streamkit.streaming.runner import available_now, run_until_drained

# step(batch, previous_state or None) -> (output, new_state). Where the new state follows from the
# output, it may be a function of it, so that a costly output is computed once.
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame | Callable[[DataFrame], DataFrame]]]


def previous_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """The state that the batch before ``batch_id`` left, which must exist; None at the start."""
    return spark.read.parquet(f"{state_dir}/batch_id={batch_id - 1}") if batch_id else None


def last_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state that the last batch left."""
    states = spark.read.parquet(state_dir)
    return states.filter(F.col("batch_id") == states.agg(F.max("batch_id")).first()[0]).drop("batch_id")


def _check_order(batch: DataFrame, order: str, path: str, batch_id: int) -> None:
    """Fail if ``batch`` has rows that belong before those of an earlier batch."""
    spark = batch.sparkSession
    low, high = batch.agg(F.min(order), F.max(order)).first()
    seen = spark.read.parquet(f"{path}/batch_id={batch_id - 1}").first()[0] if batch_id else None
    if low is not None and seen is not None and low <= seen:
        raise ValueError(f"{order} {low} arrived after {seen} was processed; this stream needs its input in order")
    highest = max((x for x in (high, seen) if x is not None), default=None)
    spark.createDataFrame([(highest,)], "seen bigint").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_carried(stream: DataFrame, step: Step, out_dir: str, state_dir: str, checkpoint: str,
                retries: int = 2, delay_seconds: float = 2.0,
                sink: Callable[[DataFrame, int], None] | None = None,
                order: str | None = None) -> int:
    """Run ``stream`` until drained, applying ``step`` to each micro-batch.

    Output goes to ``out_dir/batch_id=N`` (or through ``sink``, for steps that give their state
    as a table), new state to
    ``state_dir/batch_id=N``; both overwrite on replay. Failures restart the query
    from its checkpoint after ``delay_seconds``, at most ``retries`` times. With
    ``order``, a batch may have its rows in any order, but a row below one of an earlier
    batch stops the stream with an error.
    """
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if order:
                _check_order(batch, order, f"{state_dir}-order", batch_id)
            out, state = step(batch, previous_state(spark, state_dir, batch_id))
            written = f"{out_dir}/batch_id={batch_id}"
            if sink is None:
                out.write.mode("overwrite").parquet(written)
            if callable(state):
                state = state(spark.read.schema(out.schema).parquet(written))
            state.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")
            if sink is not None:
                sink(out, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each)
    return run_until_drained(available_now(writer, checkpoint), retries=retries,
                             delay_seconds=delay_seconds)


FEED = "_feed"


def marker_count_step(keys: list[str] | None = None, value: str = "value", seq: str = "seq",
                      marker: str = "print") -> Step:
    """Words since the previous marker, per key (or for the whole feed).

    State per key: ``open``, the non-marker rows after the key's last marker.
    Within a batch the segments come from the bucketed prefix scan; the first
    marker of a key adds the rows left open by earlier batches.
    """
    user_keys = keys or []
    keys = user_keys or [FEED]

    def step(batch: DataFrame, prev: DataFrame | None):
        rows = batch if user_keys else batch.withColumn(FEED, F.lit(0))
        seg = mark_segments(rows, keys, value=value, seq=seq, marker=marker).rows
        counts = (seg.filter(~F.col("is_marker")).groupBy(*keys, "segment")
                  .agg(F.count(F.lit(1)).alias("n")))
        per_key = seg.groupBy(*keys).agg(F.count_if("is_marker").alias("m"))
        old = (prev if prev is not None else
               batch.sparkSession.createDataFrame([], rows.select(*keys).schema.add("open", "long")))
        markers = seg.filter("is_marker").select(*keys, F.col("seq").alias("marker_seq"), "segment")
        totals = (markers.join(counts, [*keys, "segment"], "left").join(old, keys, "left")
                  .select(*user_keys, "marker_seq",
                          (F.coalesce("n", F.lit(0)) + F.when(F.col("segment") == 0, F.coalesce("open", F.lit(0)))
                           .otherwise(F.lit(0))).cast("long").alias("total")))
        tail = (counts.join(per_key, keys).filter(F.col("segment") == F.col("m"))
                .select(*keys, F.col("n").alias("tail")))
        batch_state = per_key.join(tail, keys, "left")
        state = batch_state.join(old, keys, "full_outer").select(
            *keys, F.when(F.col("m").isNull(), F.col("open"))
            .when(F.col("m") > 0, F.coalesce("tail", F.lit(0)))
            .otherwise(F.coalesce("open", F.lit(0)) + F.coalesce("tail", F.lit(0))).cast("long").alias("open"))
        return totals, state

    return step


def _state_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    joined = left.join(renamed, cond, how)
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                         *[c for c in joined.columns if c not in keys and not c.startswith("_r_")])


def running_step(keys: list[str], order: list[str], aggs: dict[str, tuple[str, str]],
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> Step:
    """Running aggregates per key over a stream (sum, count, min, max).

    State per key: each aggregate's total so far. Within a batch the running
    values come from the bucketed prefix scan and are combined with the carried
    totals; ``finish`` derives output columns (for example a mean from sum and count).
    """
    user_keys = keys
    keys = keys or [FEED]

    def step(batch: DataFrame, prev: DataFrame | None):
        rows = batch if user_keys else batch.withColumn(FEED, F.lit(0))
        within = running_aggregate(rows, keys, order, {f"_w_{n}": fc for n, fc in aggs.items()})
        totals = rows.groupBy(*keys).agg(*[AGGREGATES[f](c).alias(f"_b_{n}") for n, (f, c) in aggs.items()])
        old = prev if prev is not None else totals.limit(0).select(
            *keys, *[F.col(f"_b_{n}").alias(f"_s_{n}") for n in aggs])
        joined = _state_join(within, old, keys, "left")
        out = joined.select(*[c for c in rows.columns if c != FEED or user_keys], *[
            combine_totals(f, F.col(f"_s_{n}"), F.col(f"_w_{n}")).alias(n) for n, (f, _) in aggs.items()])
        merged = _state_join(totals, old, keys, "full_outer")
        state = merged.select(*keys, *[
            combine_totals(f, F.col(f"_s_{n}"), F.col(f"_b_{n}")).alias(f"_s_{n}") for n, (f, _) in aggs.items()])
        return (finish(out) if finish else out), state

    return step


def running_avg_step(key: str, value: str, seq: str = "seq", out: str = "running_avg") -> Step:
    """Running mean of ``value`` per ``key``: carried sum and count."""
    return running_step([key], [seq], {"_sum": ("sum", value), "_cnt": ("count", value)},
                        finish=lambda df: df.select(seq, key, (F.col("_sum") / F.col("_cnt")).alias(out)))


def count_window_step(keys: list[str], order: str, size: int, columns: list[str],
                      aggs: list, finish: Callable[[DataFrame], DataFrame] | None = None) -> Step:
    """Blocks of ``size`` consecutive rows per key over a stream, each emitted once complete.

    State per key: the rows of its unfinished last block (fewer than ``size``)
    and the number of blocks already emitted, so block numbers continue across
    batches. ``aggs`` are aggregate expressions over ``columns`` for a block.
    """
    user_keys = keys
    keys = keys or [FEED]
    carried = [order, *columns]

    def step(batch: DataFrame, prev: DataFrame | None):
        rows = (batch if user_keys else batch.withColumn(FEED, F.lit(0))).select(*keys, *carried)
        if prev is None:
            prev = rows.limit(0).select(*keys, *carried, F.lit(None).cast("long").alias("_blocks"))
        pending = prev.filter(F.col(order).isNotNull()).select(*keys, *carried)
        done = prev.filter(F.col(order).isNull()).select(*keys, "_blocks")
        both = rows.unionByName(pending)
        numbered = running_aggregate(both, keys, [order], {"_rn": ("count", F.lit(1))})
        numbered = numbered.withColumn("_local", F.floor((F.col("_rn") - 1) / size).cast("long"))
        blocks = numbered.groupBy(*keys, "_local").agg(F.count(F.lit(1)).alias("_n"), *aggs)
        complete = _state_join(blocks.filter(F.col("_n") == size), done, keys, "left")
        out = complete.select(*[k for k in keys if k != FEED or user_keys],
                              (F.col("_local") + F.coalesce("_blocks", F.lit(0))).alias("window_no"),
                              *[c for c in blocks.columns if c not in (*keys, "_local", "_n")])
        sizes = blocks.select(*keys, "_local", "_n")
        left = (numbered.join(sizes, [*keys, "_local"]).filter(F.col("_n") < size)
                .select(*keys, *carried, F.lit(None).cast("long").alias("_blocks")))
        finished = blocks.filter(F.col("_n") == size).groupBy(*keys).agg(F.count(F.lit(1)).alias("_new"))
        counted = _state_join(finished, done, keys, "full_outer").select(
            *keys, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in carried],
            (F.coalesce("_blocks", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("_blocks"))
        return (finish(out) if finish else out), left.unionByName(counted)

    return step


def open_segment_step(snapshot: Callable[[Segments], DataFrame], keys: list[str] | None = None,
                      value: str = "value", seq: str = "seq", marker: str = "print") -> Step:
    """Per-segment marker snapshots (distinct words, counts since the last marker)
    over a stream.

    State: the words after each key's last marker (the open segment), at most one
    segment's rows. Each batch numbers segments over carried and new rows with the
    batch scan and applies ``snapshot`` (a batch marker operator); carried rows hold
    no marker, so every marker it reports is new.
    """
    user_keys = keys or []
    keys = user_keys or [FEED]

    def step(batch: DataFrame, prev: DataFrame | None):
        rows = (batch if user_keys else batch.withColumn(FEED, F.lit(0))).select(*keys, seq, value)
        if prev is not None:
            rows = rows.unionByName(prev.select(*keys, seq, value))
        seg = mark_segments(rows, keys, value=value, seq=seq, marker=marker)
        out = snapshot(seg)
        if not user_keys:
            out = out.drop(FEED)
        per_key = seg.rows.groupBy(*keys).agg(F.count_if("is_marker").alias("_m"))
        open_rows = (seg.rows.join(per_key, keys).filter(F.col("segment") == F.col("_m"))
                     .select(*keys, "seq").join(rows, [*keys, "seq"]).select(*keys, seq, value))
        return out, open_rows

    return step


def cumulative_marker_step(keys: list[str] | None = None, value: str = "value",
                           seq: str = "seq", marker: str = "print") -> Step:
    """Cumulative word counts at every marker over a stream.

    State per key: the count of every word seen so far (markers included, as
    the marker word). A batch's maps come from the batch operator and are merged
    with the key's carried counts; the carried table then absorbs the batch.
    """
    user_keys = keys or []
    keys = user_keys or [FEED]

    def step(batch: DataFrame, prev: DataFrame | None):
        rows = (batch if user_keys else batch.withColumn(FEED, F.lit(0))).select(*keys, seq, value)
        seg = mark_segments(rows, keys, value=value, seq=seq, marker=marker)
        fresh = marker_word_counts(seg)
        batch_counts = seg.rows.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))
        if prev is None:
            prev = batch_counts.limit(0)
        carried = prev.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("_carried"))
        merged = _state_join(fresh, carried, keys, "left").select(
            *user_keys, "marker_seq",
            F.when(F.col("_carried").isNull(), F.col("counts")).otherwise(F.map_zip_with(
                "counts", "_carried", lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))))
            .alias("counts"))
        both = batch_counts.unionByName(prev.select(*keys, "word", "count"))
        state = both.groupBy(*keys, "word").agg(F.sum("count").cast("long").alias("count"))
        return merged, state

    return step


def resend_step(key: str, order: str, time: str, within_seconds: float, forget_seconds: float) -> Step:
    """Pass on rows, but not those that repeat a row sent shortly before.

    A row is dropped if the last earlier row with the same ``key`` came at most ``within_seconds``
    before it; rows with a null key always pass. State: when each key was last seen. Keys are forgotten
    ``forget_seconds`` after the latest ``time`` of all, so rows must not lag behind by more than that.
    """
    def recent(latest: int | None) -> Column:
        return F.unix_micros("_seen._at") >= F.lit(latest) - int(forget_seconds * 1_000_000)

    def step(batch: DataFrame, prev: DataFrame | None):
        if prev is not None:
            prev = prev.filter(recent(prev.agg(F.max(F.unix_micros("_seen._at"))).first()[0]))
        # The digest stands for the key, whatever its length.
        digest = F.unhex(F.sha2(F.col(key).cast("string"), 256))
        rows = batch.withColumn("_key", digest).withColumn("_seen", F.struct(order, F.col(time).alias("_at")))
        # Asked of the key itself, this spares the digests to passes that only count or order rows.
        keyed = rows.filter(F.col(key).isNotNull())
        both = keyed if prev is None else keyed.unionByName(
            prev.withColumn(order, F.col("_seen")[order]), allowMissingColumns=True)
        marked = running_aggregate(both.withColumn("_new", F.col(time).isNotNull()), ["_key"], [order],
                                   {"_last": ("max", "_seen")}, inclusive=False)
        gap = F.unix_micros(time) - F.unix_micros("_last._at")
        passed = marked.filter("_new").filter(F.coalesce(gap > int(within_seconds * 1_000_000), F.lit(True)))
        out = passed.select(*batch.columns).unionByName(batch.filter(F.col(key).isNull()))
        last = both.groupBy("_key").agg(F.max("_seen").alias("_seen"))
        # The newest row of all is the last of its key, so what its time lets go is surely old. The exact rule
        # holds when the state is read; here it would take grouping all rows twice.
        newest = both.agg(F.unix_micros(F.max("_seen")["_at"])).first()[0]
        return out, last if newest is None else last.filter(recent(newest))

    return step

"""Caller-supplied Python functions over streams.

Each form gives the same rows however the stream is cut into micro-batches, stopped and
started again. What a function still needs (a running result, the rows of an open window) is
carried from batch to batch as a table; see :mod:`streamkit.streaming.carried`. Streams must
bring their rows in the order of the order column, batch by batch; within a batch any order will do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamkit.operators.running import plan_buckets, running_aggregate
from streamkit.operators.udf import (
    _fields, _group_bounds, _slices, cogroup_apply, keyed_running_reduce, pandas_to_arrow, rows_to_arrow,
    window_apply,
)
from streamkit.streaming.carried import FEED, Step, _state_join, last_state, run_carried


def reduce_step(keys: list[str], order: str, values: list[str], fn: Callable[[tuple, tuple], tuple],
                value_schema: str, associative: bool = False) -> Step:
    """Fold each key's ``values`` with ``fn(result, row) -> result``, putting out every result.

    The key's first row is its first result. State per key: the last result, which the next
    batch's fold takes as the key's first row. See
    :func:`streamkit.operators.udf.keyed_running_reduce` for ``associative``, which spreads
    a busy key over tasks.
    """
    names = _fields(value_schema).fieldNames()

    def step(batch: DataFrame, prev: DataFrame | None):
        rows = batch.select(*keys, order, *values, F.lit(1).alias("_new"))
        buckets = plan_buckets(batch, order) if associative else None
        if prev is not None:
            rows = rows.unionByName(prev.select(
                *keys, order, *[F.col(name).alias(value) for name, value in zip(names, values)], F.lit(0).alias("_new")))
        folded = keyed_running_reduce(rows, keys, [order, "_new"], values, fn, value_schema, associative, buckets=buckets)

        def last(written: DataFrame) -> DataFrame:
            results = written if prev is None else written.unionByName(prev)
            return (results.groupBy(*keys).agg(F.max_by(F.struct(order, *names), order).alias("_last"))
                    .select(*keys, "_last.*"))

        return folded.filter("_new = 1").drop("_new"), last

    return step


def window_step(keys: list[str], order: str, size: int, columns: list[str],
                fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, raw: bool = False) -> Step:
    """Hand every ``size`` consecutive rows of a key (of the whole feed without ``keys``) to ``fn``, once
    they are complete and in order, with their ``window_no``. See
    :func:`streamkit.operators.udf.cogroup_apply` for ``raw``, which suits short windows.

    State: the rows of each key's open window, and how many rows its finished windows hold.
    """
    groups = keys or [FEED]

    def step(batch: DataFrame, prev: DataFrame | None):
        rows = (batch if keys else batch.withColumn(FEED, F.lit(0))).select(*groups, order, *columns)
        done = rows.limit(0).select(*groups, F.lit(0).cast("long").alias("_done"))
        if prev is not None:
            rows = rows.unionByName(prev.filter("_done IS NULL").drop("_done"))
            done = prev.filter("_done IS NOT NULL").select(*groups, "_done")
        before = F.coalesce("_done", F.lit(0))
        reached = _state_join(rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")), done, groups, "full_outer").select(
            *groups, before.alias("_before"), (before + F.coalesce("_n", F.lit(0))).alias("_all"))
        finished = F.col("_all") - F.col("_all") % size
        numbered = _state_join(running_aggregate(rows, groups, [order], {"_place": ("count", F.lit(1))}),
                               reached, groups, "left").withColumn("_place", F.col("_place") + F.col("_before") - 1)
        whole = numbered.filter(F.col("_place") < finished).select(
            *keys, order, *columns, F.floor(F.col("_place") / size).alias("window_no"))
        still_open = numbered.filter(F.col("_place") >= finished).select(*groups, order, *columns)
        state = still_open.unionByName(reached.select(*groups, finished.alias("_done")), allowMissingColumns=True)
        return window_apply(whole, keys, ["window_no"], fn, schema, order=[order], raw=raw), state

    return step


def run_cogroup(left: DataFrame, right: DataFrame, keys: list[str], time: str, size: str,
                fn: Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, work: str,
                delay_seconds: float = 3600.0, raw: bool = False) -> DataFrame:
    """Hand two streams' rows of each key and window of ``time`` to ``fn(key, left_rows, right_rows)``.
    See :func:`streamkit.operators.udf.cogroup_apply` for ``raw``, which suits groups of few rows.

    A group is complete, and goes to ``fn``, once both streams are ``delay_seconds`` past its end. Until
    then its rows wait in the state. The result adds what ``fn`` makes of the groups that wait
    at the end of the input; these are handed over again when more rows have come. A row for a group
    that was complete stops the stream with an error: it needs a longer delay.
    """
    spark = left.sparkSession
    names = {"_left": left.columns, "_right": right.columns}
    types = {side: df.schema for side, df in (("_left", left), ("_right", right))}

    def tagged(df: DataFrame, side: str) -> DataFrame:
        other = "_right" if side == "_left" else "_left"
        return df.select(F.unix_micros(time).alias("_at"), F.window(time, size).end.alias("_end"),
                         F.struct(*names[side]).alias(side), F.lit(None).cast(types[other]).alias(other))

    def apply(rows: DataFrame) -> DataFrame:
        sides = [rows.filter(F.col(side).isNotNull()).select(f"{side}.*") for side in names]
        return cogroup_apply(*sides, keys, time, size, fn, schema, raw)

    def step(batch: DataFrame, prev: DataFrame | None):
        clocks = [F.max(F.when(F.col(side).isNotNull(), F.col("_at"))).alias(side) for side in names]
        seen = batch.agg(*clocks).first()
        old = prev.filter("_clock IS NOT NULL").select("_clock.*").first() if prev is not None else (None, None)
        now = [max((t for t in both if t is not None), default=None) for both in zip(seen, old)]

        def complete(clock) -> Column:
            if None in tuple(clock):
                return F.lit(False)
            return F.unix_micros("_end") + int(delay_seconds * 1_000_000) <= min(clock)

        if not batch.filter(complete(old)).isEmpty():
            raise ValueError(f"rows came more than {delay_seconds} s after their window; use a longer delay")
        waiting = batch if prev is None else batch.unionByName(prev.filter("_clock IS NULL").drop("_clock"))
        clock = spark.createDataFrame([(tuple(now),)], "_clock struct<l: bigint, r: bigint>")
        return (apply(waiting.filter(complete(now))),
                waiting.filter(~complete(now)).unionByName(clock, allowMissingColumns=True))

    both = tagged(left, "_left").unionByName(tagged(right, "_right"))
    run_carried(both, step, f"{work}/out", f"{work}/state", f"{work}/checkpoint")
    finished = spark.read.parquet(f"{work}/out").drop("batch_id")
    return finished.unionByName(apply(last_state(spark, f"{work}/state").filter("_clock IS NULL")))


class KeyedProcessor:
    """Per-key logic with state for :func:`run_processor`.

    ``state_schema`` describes the state tuple: a value state is one field, a list or map state
    an array or map field, a reducing state a value that ``process`` reduces into.
    """

    state_schema: str = ""
    output_schema: str = ""

    def initial_state(self) -> tuple:
        raise NotImplementedError

    def process(self, key: tuple, rows: pd.DataFrame, state: tuple) -> tuple[pd.DataFrame, tuple]:
        """Take one key's next rows, in order, and return output and new state. A key with many rows
        gets them over several calls."""
        raise NotImplementedError


def processor_step(keys: list[str], order: str, processor: KeyedProcessor) -> Step:
    """Run ``processor`` over each key's rows in order.

    Rows are sorted by key and order and reach the processor one Arrow batch at a time, so a task
    holds no more than that of a busy key. Output (``_out``) and states (``_key``, ``_state``) are
    written as one table.
    """
    out_type, state_type = _fields(processor.output_schema), _fields(processor.state_schema)

    def step(batch: DataFrame, prev: DataFrame | None):
        rows = batch.withColumn("_state", F.lit(None).cast(state_type))
        if prev is not None:
            rows = rows.unionByName(prev, allowMissingColumns=True)
        key_type = T.StructType([batch.schema[key] for key in keys])
        result = T.StructType([T.StructField("_out", out_type), T.StructField("_key", key_type),
                               T.StructField("_state", state_type)])
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = rows.repartition(tasks, *keys).sortWithinPartitions(*keys, F.col("_state").isNull(), order)
        done = ordered.mapInArrow(_processing(keys, processor, out_type, key_type, state_type), result)
        return done, lambda written: written.filter("_state IS NOT NULL").select("_key.*", "_state")

    return step


def _processing(keys: list[str], processor: KeyedProcessor, out_type, key_type, state_type):
    out_schema, key_schema, state_schema = map(to_arrow_schema, (out_type, key_type, state_type))

    def records(outs: list[pd.DataFrame], closed: list[tuple[tuple, tuple]]) -> Iterator[pa.RecordBatch]:
        """Output rows, then the last states of keys."""
        outs = [out for out in outs if len(out)]
        if outs:
            made = pandas_to_arrow(pd.concat(outs, ignore_index=True), out_schema).combine_chunks().to_struct_array()
            yield from _columns(made, None, None)
        if closed:
            found, states = ([item[side] for item in closed] for side in (0, 1))
            yield from _columns(None, rows_to_arrow(found, key_schema).to_struct_array(),
                                rows_to_arrow(states, state_schema).to_struct_array())

    def _columns(*arrays) -> Iterator[pa.RecordBatch]:
        length = len(next(array for array in arrays if array is not None))
        types = [pa.struct(list(schema)) for schema in (out_schema, key_schema, state_schema)]
        filled = [pa.nulls(length, kind) if array is None else array for array, kind in zip(arrays, types)]
        yield from pa.Table.from_arrays(filled, ["_out", "_key", "_state"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.drop_columns(["_state"]).to_pandas()
            numbers, found = _group_bounds(rows, keys)
            bounds = _slices(numbers, len(found))
            outs, closed = [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                now = tuple(batch[name][start].as_py() for name in keys)
                if now != key:
                    if key is not None:
                        closed.append((key, state))
                    key, state = now, processor.initial_state()
                carried = batch["_state"][start].as_py()
                if carried is not None:
                    state, start = tuple(carried.values()), start + 1
                if start < end:
                    out, state = processor.process(key, rows.iloc[start:end], state)
                    outs.append(out)
            yield from records(outs, closed)
        if key is not None:
            yield from records([], [(key, state)])

    return run


def run_processor(stream: DataFrame, keys: list[str], order: str, processor: KeyedProcessor, work: str) -> DataFrame:
    """Run ``processor`` over ``stream`` until it is drained, and return all its output so far.

    Starting again with the same ``work`` folder goes on where the last run stopped.
    """
    run_carried(stream, processor_step(keys, order, processor), f"{work}/out", f"{work}/state",
                f"{work}/checkpoint", order=order)
    return stream.sparkSession.read.parquet(f"{work}/out").filter("_out IS NOT NULL").select("_out.*")

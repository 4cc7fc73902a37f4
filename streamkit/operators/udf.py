"""Entry points for caller-supplied Python logic that expressions cannot state.

Data reaches Python in Arrow batches: ``mapInArrow`` and ``applyInArrow`` move
record batches without Spark's per-group pandas conversion, and window and
co-group functions see many small groups per Python call (rows sorted by group,
cut into slices), so callers still write plain Python or pandas functions at a
fraction of the per-group cost. Results are built as Arrow arrays from Python
values, so NaN stays NaN instead of turning into null.

Where an operation would hand one hot key's rows to a single Python worker, the
function offers a split form: ``associative=True`` for running reduces, a
``partial`` combiner for group reduces.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamkit.operators.running import BUCKET, plan_buckets


def _fields(schema: str | T.StructType) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def _column(values: list, typ: pa.DataType) -> pa.Array:
    """An Arrow column from Python values; NaN is kept in floating columns and
    read as null elsewhere (pandas marks missing numbers and objects with NaN)."""
    if not pa.types.is_floating(typ):
        values = [None if isinstance(v, float) and v != v else v for v in values]
    return pa.array(values, type=typ, from_pandas=False)


def rows_to_arrow(rows: list[tuple] | list[dict], schema: pa.Schema) -> pa.Table:
    """Rows (tuples in schema order, or dicts by name) as an Arrow table."""
    names = schema.names
    if rows and isinstance(rows[0], dict):
        cols = [[r.get(n) for r in rows] for n in names]
    else:
        cols = [list(c) for c in zip(*rows)] if rows else [[] for _ in names]
    return pa.Table.from_arrays([_column(c, f.type) for c, f in zip(cols, schema)], schema=schema)


def pandas_to_arrow(pdf: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    """A pandas result as an Arrow table of ``schema`` (missing columns are null)."""
    n = len(pdf)
    cols = [pdf[f.name].tolist() if f.name in pdf.columns else [None] * n for f in schema]
    return pa.Table.from_arrays([_column(c, f.type) for c, f in zip(cols, schema)], schema=schema)


# pandas would turn integers into floats where a column has nulls.
EXACT_INTEGERS = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype(), pa.int16(): pd.Int16Dtype(),
                  pa.int8(): pd.Int8Dtype()}


def plain_integers(pdf: pd.DataFrame) -> pd.DataFrame:
    """``pdf`` with ordinary integer columns wherever they have no nulls."""
    return pdf.astype({c: t.numpy_dtype for c, t in pdf.dtypes.items()
                       if t in EXACT_INTEGERS.values() and not pdf[c].hasnans})


def _key_of(key) -> tuple:
    return tuple(k.as_py() if hasattr(k, "as_py") else k for k in key)


def _group_bounds(pdf: pd.DataFrame, keys: list[str]) -> tuple[np.ndarray, list[tuple]]:
    """Group numbers of sorted rows (non-decreasing) and each group's key."""
    numbers = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
    first = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]) if len(numbers) else np.array([], int)
    return numbers, list(pdf[keys].iloc[first].itertuples(index=False, name=None))


def _slices(numbers: np.ndarray, n: int) -> np.ndarray:
    """Row offsets where each of the ``n`` groups starts (plus the end)."""
    return np.searchsorted(numbers, np.arange(n + 1))


def _pieces(pdf: pd.DataFrame, bounds: np.ndarray, raw: bool) -> Iterator[pd.DataFrame | dict[str, np.ndarray]]:
    """The rows between each offset and the next: as frames, or with ``raw`` as arrays by column name."""
    spans = zip(bounds[:-1], bounds[1:])
    if not raw:
        return (pdf.iloc[start:end] for start, end in spans)
    columns = {name: column.to_numpy("datetime64[us]" if isinstance(column.dtype, pd.DatetimeTZDtype) else None)
               for name, column in pdf.items()}
    return ({name: column[start:end] for name, column in columns.items()} for start, end in spans)


def apply_sorted_groups(df: DataFrame, keys: list[str],
                        per_batch: Callable[[pd.DataFrame], Iterable[pd.DataFrame | list[tuple]]],
                        schema: str | T.StructType, order: Sequence[str] = (),
                        exact: bool = False) -> DataFrame:
    """Run ``per_batch`` over whole groups of ``keys``, many groups per Python call.

    Rows are hash-partitioned and sorted by ``keys``, then ``order``; with ``exact``, integer
    columns with nulls stay integers; each Arrow batch is handed
    over as complete groups, the batch's last group being held back until the
    next batch shows where it ends. ``per_batch`` returns output frames or lists of
    rows (for example one per group). Small groups then cost a pandas slice each instead
    of a separate Arrow round trip per group; memory stays one batch plus one group.
    """
    st = _fields(schema)
    arrow_schema = to_arrow_schema(st)

    def emit(pdf: pd.DataFrame) -> Iterator[pa.RecordBatch]:
        frames, rows = [], []
        for out in per_batch(pdf):
            if not isinstance(out, pd.DataFrame):
                rows.extend(out)
            elif len(out):
                frames.append(out)
        if frames:
            yield from pandas_to_arrow(pd.concat(frames, ignore_index=True), arrow_schema).to_batches()
        if rows:
            yield from rows_to_arrow(rows, arrow_schema).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            pdf = batch.to_pandas(types_mapper=EXACT_INTEGERS.get if exact else None)
            if held is not None:
                pdf = pd.concat([held, pdf], ignore_index=True)
            if pdf.empty:
                continue
            group_no = pdf.groupby(keys, sort=False, dropna=False).ngroup()
            last = (group_no == group_no.iloc[-1]).to_numpy()
            held = pdf[last]
            yield from emit(pdf[~last])
        if held is not None and len(held):
            yield from emit(held)

    # The number is given, since Spark would merge these small partitions into a few slow tasks.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).sortWithinPartitions(*keys, *order).mapInArrow(run, st)


# per-row map, filter and key functions, vectorised.

def udf_map_filter(df: DataFrame, col: str,
                   map_fn: Callable[[pd.Series], pd.Series] | None = None,
                   map_type: str = "string",
                   filter_fn: Callable[[pd.Series], pd.Series] | None = None,
                   key_fn: Callable[[pd.Series], pd.Series] | None = None,
                   key_type: str = "string", out: str = "mapped", key: str = "key") -> DataFrame:
    """Filter by ``filter_fn`` (Series -> bool Series), then add ``out = map_fn(col)``
    and ``key = key_fn(out)``. Each function receives whole Arrow batches as Series, the last two
    only rows that the filter keeps.

    All functions run in one Python worker for each task: one for the filter and another for the
    rest would hold twice the memory.
    """
    made = {out: map_type} if map_fn is not None else {}
    if key_fn is not None:
        made[key] = key_type
    if filter_fn is None and not made:
        return df

    def run(values: pd.Series) -> pd.DataFrame:
        keep = np.ones(len(values), bool)
        if filter_fn is not None:
            keep = filter_fn(values).fillna(False).astype(bool).to_numpy()
        found = values[keep].reset_index(drop=True)
        # Dropped rows get a neighbour's results, since missing ones would turn integers into floats.
        place = np.maximum(np.cumsum(keep) - 1, 0)
        columns = {"keep": pd.Series(keep)}
        for k, fn in enumerate(f for f in (map_fn, key_fn) if f is not None):
            found = fn(found)
            columns[f"made_{k}"] = (found.iloc[place].reset_index(drop=True) if keep.any()
                                    else pd.Series([None] * len(values), dtype=object))
        return pd.DataFrame(columns)

    types = ", ".join(["keep boolean", *(f"made_{k} {t}" for k, t in enumerate(made.values()))])
    # Spark would run a deterministic function twice, for the filter and for the columns.
    once = F.pandas_udf(run, types).asNondeterministic()
    rows = df.withColumn("_made", once(F.col(col))).filter("_made.keep")
    return rows.withColumns({name: F.col(f"_made.made_{k}") for k, name in enumerate(made)}).drop("_made")


# flat map, zero or more rows per row.

def udtf_flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict]],
                  schema: str | T.StructType) -> DataFrame:
    """Apply ``fn(row_dict) -> iterable of row dicts`` to every row, batch by batch."""
    st = _fields(schema)
    arrow_schema = to_arrow_schema(st)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for rec in batch.to_pylist() for r in fn(rec)]
            yield from rows_to_arrow(rows, arrow_schema).to_batches()

    return df.mapInArrow(run, st)


# keyed running reduce in arrival order.

def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for batch in batches:
        yield list(zip(*[c.to_pylist() for c in batch.columns]))


def _fold(batches, n_keys, n_order, n_vals, fn, emit, seed_cols=0):
    """Fold sorted rows; ``emit`` is 'every' (each step) or 'last' (per group)."""
    current, acc, seen = object(), None, False
    for rows in _rows(batches):
        out = []
        for row in rows:
            k = row[:n_keys]
            vals = row[n_keys + n_order:n_keys + n_order + n_vals]
            if k != current:
                if emit == "last" and seen:
                    out.append(current + acc)
                current = k
                # Seed columns end with a flag telling whether a carry exists.
                seed = row[n_keys + n_order + n_vals:n_keys + n_order + n_vals + seed_cols]
                acc = tuple(fn(tuple(seed[:-1]), tuple(vals))) if seed_cols and seed[-1] else tuple(vals)
            else:
                acc = tuple(fn(acc, tuple(vals)))
            seen = True
            if emit == "every":
                out.append(row[:n_keys + n_order] + acc)
        if out:
            yield out
    if emit == "last" and seen:
        yield [current + acc]


def keyed_running_reduce(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                         fn: Callable[[tuple, tuple], tuple], value_schema: str,
                         associative: bool = False, rows_per_bucket: int | None = None,
                         buckets: tuple[int, int, int] | None = None) -> DataFrame:
    """Fold each key's ``values`` in ``order`` with ``fn(acc, row) -> acc``, seeded by
    the key's first row, emitting every intermediate result.

    Sequential (default): one hash partition per key, sorted, folded as a stream
    of Arrow batches (memory stays one batch). Any function works, but one key is
    one task. ``associative=True`` (``fn(fn(a, b), c) == fn(a, fn(b, c))``) splits
    each key into ``seq`` ranges: fold each range, fold the range totals into a
    carry, then refold each range seeded by its carry; hot keys use many tasks.
    """
    vst = _fields(value_schema)
    base = df.select(*keys, *order, *values)
    key_fields = [f for f in base.schema.fields if f.name in keys]
    order_fields = [f for f in base.schema.fields if f.name in order]
    out_schema = T.StructType(key_fields + order_fields + vst.fields)
    nk, no, nv = len(keys), len(order), len(values)

    def folding(schema: T.StructType, n_keys: int, emit: str, seed_cols: int = 0):
        arrow_schema = to_arrow_schema(schema)

        def run(batches):
            for rows in _fold(batches, n_keys, no, nv, fn, emit, seed_cols):
                yield from rows_to_arrow(rows, arrow_schema).to_batches()
        return run

    if not associative:
        return (base.repartition(*keys).sortWithinPartitions(*keys, *order)
                .mapInArrow(folding(out_schema, nk, "every"), out_schema))

    lo, width, _ = buckets or plan_buckets(base, order[0], rows_per_bucket)
    bucketed = base.withColumn(BUCKET, F.floor((F.col(order[0]) - lo) / width).cast("long"))
    bkeys = [*keys, BUCKET]
    bucket_field = [T.StructField(BUCKET, T.LongType())]
    tot_schema = T.StructType(key_fields + bucket_field + vst.fields)
    totals = (bucketed.select(*bkeys, *order, *values).repartition(*bkeys)
              .sortWithinPartitions(*bkeys, *order)
              .mapInArrow(folding(tot_schema, nk + 1, "last"), tot_schema))
    carry_names = [f"_c{i}" for i in range(nv)]
    carry_schema = T.StructType(key_fields + bucket_field + [
        T.StructField(n, f.dataType) for n, f in zip(carry_names, vst.fields)]
        + [T.StructField("_has", T.BooleanType())])
    carry_arrow = to_arrow_schema(carry_schema)

    def carry_fold(batches):
        current, acc = object(), None
        for rows in _rows(batches):
            out = []
            for row in rows:
                k, b, vals = row[:nk], row[nk], tuple(row[nk + 1:])
                if k != current:
                    current, acc = k, None
                out.append(k + (b,) + (acc if acc is not None else (None,) * nv) + (acc is not None,))
                acc = vals if acc is None else tuple(fn(acc, vals))
            yield from rows_to_arrow(out, carry_arrow).to_batches()

    carry = (totals.repartition(*keys).sortWithinPartitions(*keys, BUCKET)
             .mapInArrow(carry_fold, carry_schema))
    # Null keys are a group like any other.
    carry = carry.withColumnsRenamed({k: f"_of_{k}" for k in bkeys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in bkeys])
    seeded = bucketed.join(carry, same, "left").select(*bkeys, *order, *values, *carry_names, "_has")
    seed_schema = T.StructType(key_fields + bucket_field + order_fields + vst.fields)
    folded = (seeded.repartition(*bkeys).sortWithinPartitions(*bkeys, *order)
              .mapInArrow(folding(seed_schema, nk + 1, "every", seed_cols=nv + 1), seed_schema))
    return folded.select(*out_schema.fieldNames())


# whole-group reduce, with an optional combiner.

def _grouped(fn: Callable, arrow_schema: pa.Schema) -> Callable:
    """Adapt a pandas group function (with or without a key argument) to Arrow."""
    if len(inspect.signature(fn).parameters) == 1:
        return lambda table: pandas_to_arrow(fn(table.to_pandas()), arrow_schema)
    return lambda key, table: pandas_to_arrow(fn(_key_of(key), table.to_pandas()), arrow_schema)


def group_reduce(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str | T.StructType,
                 partial: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                 partial_schema: str | T.StructType | None = None) -> DataFrame:
    """Hand each key's rows to ``fn(pdf) -> pdf`` (or ``fn(key, pdf)``).

    With ``partial`` (a combiner, like a map-side combine) every Arrow batch is
    first reduced per key to ``partial_schema`` rows before the shuffle, and
    ``fn`` then receives those partial rows; a hot key reaches ``fn`` as one row
    per input batch instead of all its rows.
    """
    st = _fields(schema)
    if partial is None:
        return df.groupBy(*keys).applyInArrow(_grouped(fn, to_arrow_schema(st)), st)
    pst = _fields(partial_schema)
    partial_arrow = to_arrow_schema(pst)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pdf = batch.to_pandas()
                parts = [partial(g) for _, g in pdf.groupby(keys, dropna=False, sort=False)]
                yield from pandas_to_arrow(pd.concat(parts, ignore_index=True), partial_arrow).to_batches()

    partials = df.mapInArrow(combine, pst)
    return partials.groupBy(*keys).applyInArrow(_grouped(fn, to_arrow_schema(st)), st)


# window function over all rows of a key and window.

def window_apply(df: DataFrame, keys: list[str], window_cols: list[str | Column],
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType,
                 order: list[str] | None = None, raw: bool = False) -> DataFrame:
    """Hand each key and window (given as grouping columns, e.g. a count-window
    number or ``window(ts, size)``) with all its rows, sorted by ``order``, to
    ``fn(pdf) -> pdf``. With ``raw``, ``fn`` takes arrays and returns tuples, as in
    :func:`cogroup_apply`."""
    names = [c if isinstance(c, str) else f"_w{i}" for i, c in enumerate(window_cols)]
    grouped = df.select("*", *[c.alias(n) for c, n in zip(window_cols, names) if not isinstance(c, str)])
    group = [*keys, *names]
    takes_key = len(inspect.signature(fn).parameters) == 2

    def per_batch(pdf: pd.DataFrame) -> Iterator[pd.DataFrame | list[tuple]]:
        numbers, keys_of = _group_bounds(pdf, group)
        windows = _pieces(pdf.reset_index(drop=True), _slices(numbers, len(keys_of)), raw)
        return map(fn, keys_of, windows) if takes_key else map(fn, windows)

    return apply_sorted_groups(grouped, group, per_batch, schema, order=order or [])


# co-group of two inputs per key and window.

def cogroup_apply(left: DataFrame, right: DataFrame, keys: list[str], ts: str, size: str,
                  fn: Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  schema: str | T.StructType, raw: bool = False) -> DataFrame:
    """Hand both inputs' rows of each key and tumbling window to
    ``fn(key, left_pdf, right_pdf) -> pdf``; ``key`` ends with the window start.
    A group exists when either side has rows.

    With ``raw``, ``fn`` gets each side as a dict of NumPy arrays by column name (timestamps in UTC)
    and returns a list of tuples in the order of ``schema``. Where groups have few rows, making
    frames for them costs far more than what ``fn`` does."""
    # Both inputs become one tagged table (each side's columns prefixed), sorted
    # by key and window, so a Python call handles many co-groups at once.
    lcols, rcols = left.columns, right.columns
    group = [*keys, "window_start"]
    lw = left.select(*[F.col(k) for k in keys], F.window(ts, size).start.alias("window_start"),
                     F.lit(True).alias("_left"), *[F.col(c).alias(f"_l_{c}") for c in lcols],
                     *[F.lit(None).cast(right.schema[c].dataType).alias(f"_r_{c}") for c in rcols])
    rw = right.select(*[F.col(k) for k in keys], F.window(ts, size).start.alias("window_start"),
                      F.lit(False).alias("_left"),
                      *[F.lit(None).cast(left.schema[c].dataType).alias(f"_l_{c}") for c in lcols],
                      *[F.col(c).alias(f"_r_{c}") for c in rcols])

    lnames = {f"_l_{c}": c for c in lcols}
    rnames = {f"_r_{c}": c for c in rcols}

    def per_batch(pdf: pd.DataFrame) -> Iterator[pd.DataFrame | list[tuple]]:
        numbers, keys_of = _group_bounds(pdf, group)
        is_left = pdf["_left"].to_numpy(dtype=bool)
        lefts = plain_integers(pdf.loc[is_left, list(lnames)].set_axis(lcols, axis=1).reset_index(drop=True))
        rights = plain_integers(pdf.loc[~is_left, list(rnames)].set_axis(rcols, axis=1).reset_index(drop=True))
        return map(fn, keys_of, _pieces(lefts, _slices(numbers[is_left], len(keys_of)), raw),
                   _pieces(rights, _slices(numbers[~is_left], len(keys_of)), raw))

    return apply_sorted_groups(lw.unionByName(rw), group, per_batch, schema, exact=True)

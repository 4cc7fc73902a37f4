"""Exact duplicates by sorting content.

Sampled splitters range-partition the documents by their normalised text (white
space deleted), an external sort places equal texts side by side, and each text is
compared in full with its neighbour. Within a run of equal texts the longest
original comes first, then the smallest id, so the first row is the one that stays.

The splitters carry the first characters and the SHA-256 of a text, not the text,
and end in length and id: their size is bounded, and a text with a third of all
rows is spread over several partitions. Its pieces are put together afterwards
from one or two rows for each partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkit.llm.inputs import durable, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"
HEAD_CHARS = 32
_SPACES = re.compile(f"[{WHITE_SPACE}]+")
_KEYS = ["_head", "_digest", "_shorter", "_id"]


def _same_text(a: str | None, b: str | None) -> bool:
    return a == b or _SPACES.sub("", a or "") == _SPACES.sub("", b or "")


def _run_starts(digests: list[bytes], texts: pa.Array, before: tuple | None) -> np.ndarray:
    """Positions where the text differs from that of the row above."""
    starts = []
    for i, digest in enumerate(digests):
        if before is None or digest != before[0] or not _same_text(
                texts[i].as_py(), before[1] if i == 0 else texts[i - 1].as_py()):
            starts.append(i)
        before = (digest, None)
    return np.array(starts, dtype=np.int64)


def _mark_runs(batches: Iterator[pa.RecordBatch], text_in_row: bool) -> Iterator[pa.RecordBatch]:
    """Add to every row: the id of its run's first row, the run's size, whether it is
    that first row, and for the first and last run of the partition its number."""
    partition = TaskContext.get().partitionId()

    def rows(batch: pa.RecordBatch, first_ids: pa.Array, sizes: np.ndarray, heads: np.ndarray,
             edge: int | None) -> pa.RecordBatch:
        n = batch.num_rows
        columns = {
            "_row": batch.column("_row"), "_digest": batch.column("_digest"),
            "_first": first_ids, "_size": pa.array(sizes, pa.int64()),
            "_kept": pa.array(heads), "_part": pa.array([partition] * n, pa.int32()),
            "_edge": pa.array([edge] * n, pa.int32())}
        return pa.RecordBatch.from_pydict(columns)

    def one_run(slices: list[pa.RecordBatch], edge: int | None) -> Iterator[pa.RecordBatch]:
        size = sum(s.num_rows for s in slices)
        first = slices[0].column("_id")[0]
        for k, part in enumerate(slices):
            heads = np.zeros(part.num_rows, bool)
            heads[0] = k == 0
            yield rows(part, pa.array([first.as_py()] * part.num_rows, pa.int64()),
                       np.full(part.num_rows, size), heads, edge)

    open_run: list[pa.RecordBatch] = []
    before, edge = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("_row").field("text") if text_in_row else batch.column("_text")
        digests = batch.column("_digest").to_pylist()
        starts = _run_starts(digests, texts, before)
        before = (digests[-1], texts[-1].as_py())
        slim = batch.select(["_row", "_id", "_digest"])
        if not len(starts):
            open_run.append(slim)
            continue
        if starts[0]:
            open_run.append(slim.slice(0, starts[0]))
        if open_run:
            yield from one_run(open_run, edge)
            edge = None
        closed = slim.slice(starts[0], starts[-1] - starts[0])
        if closed.num_rows:
            at, sizes = starts[:-1] - starts[0], np.diff(starts)
            heads = np.zeros(closed.num_rows, bool)
            heads[at] = True
            first_ids = closed.column("_id").take(pa.array(np.repeat(at, sizes)))
            if edge == 0:  # the partition's first run may go on from the one before
                yield from one_run([closed.slice(0, sizes[0])], 0)
                edge, cut = None, sizes[0]
            else:
                cut = 0
            if closed.num_rows > cut:
                yield rows(closed.slice(cut), first_ids.slice(cut),
                           np.repeat(sizes, sizes)[cut:], heads[cut:], None)
        open_run = [slim.slice(starts[-1])]
    if open_run:
        yield from one_run(open_run, 0 if edge == 0 else 1)


def sort_duplicates(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row for every row of ``docs(doc_id, text, ...)`` with the columns named in
    ``carry`` (default: all) and

    * ``keep_id``: id of the row that stays of those with this text,
    * ``group_size``: how many rows have this text,
    * ``kept``: whether this row stays; exactly one of each text does,
    * ``text_sha256``: lowercase hex digest of the normalised text.

    A null text counts as empty. Repeated rows are copies like any others. Null ids
    sort last. An input column named like a result column is replaced by it.
    """
    results = ["keep_id", "group_size", "kept", "text_sha256"]
    names = [c for c in (docs.columns if carry is None else carry) if c not in results]
    plain = F.translate(text_or_empty(), WHITE_SPACE, "")
    source = docs.select(
        F.struct(*names).alias("_row") if names else F.struct(F.lit(0).alias("_")).alias("_row"),
        *([] if "text" in names else [text_or_empty().alias("_text")]), F.left(plain, F.lit(HEAD_CHARS)).alias("_head"),
        F.unhex(F.sha2(plain, 256)).alias("_digest"),
        (-F.char_length(text_or_empty())).alias("_shorter"),
        F.col("doc_id").cast("long").alias("_id"))
    order = [F.col(k).asc_nulls_last() for k in _KEYS]
    marked = source.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType([
        source.schema["_row"],
        T.StructField("_digest", T.BinaryType()), T.StructField("_first", T.LongType()),
        T.StructField("_size", T.LongType()), T.StructField("_kept", T.BooleanType()),
        T.StructField("_part", T.IntegerType()), T.StructField("_edge", T.IntegerType())])
    text_in_row = "text" in names
    marked = durable(marked.mapInArrow(lambda rows: _mark_runs(rows, text_in_row), schema))

    # At most two runs of each partition can go on in a neighbouring one.
    edges = (marked.filter(F.col("_edge").isNotNull()).groupBy("_part", "_edge")
             .agg(F.max("_size").alias("_size"), F.first("_digest").alias("_digest"),
                  F.max(F.struct("_kept", "_first"))["_first"].alias("_first")))
    in_order = Window.orderBy("_part", "_edge")
    text_starts = F.coalesce(F.col("_digest") != F.lag("_digest").over(in_order), F.lit(True))
    joined = (edges.withColumn("_new", text_starts.cast("int"))
              .withColumn("_run", F.sum("_new").over(in_order)))
    whole = Window.partitionBy("_run").orderBy("_part", "_edge").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    joined = joined.select("_part", "_edge", (F.col("_new") == 1).alias("_leads"),
                           F.first("_first").over(whole).alias("_all_first"),
                           F.sum("_size").over(whole).alias("_all_size"))
    return (marked.join(F.broadcast(joined), ["_part", "_edge"], "left")
            .select(*(F.col("_row")[c].alias(c) for c in names),
                    F.when(F.col("_leads").isNull(), F.col("_first"))
                    .otherwise(F.col("_all_first")).alias("keep_id"),
                    F.coalesce("_all_size", "_size").alias("group_size"),
                    (F.col("_kept") & F.coalesce("_leads", F.lit(True))).alias("kept"),
                    F.lower(F.hex("_digest")).alias("text_sha256")))

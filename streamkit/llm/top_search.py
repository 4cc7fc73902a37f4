"""Exact search for the highest inner products, by distributed histogram selection.

All rows are scored against a block of queries, and every task counts the scores in bins.
The summed counts tell which bin holds each query's k-th highest score. That bin is cut into
finer bins and the scores are counted again, until the bin is one whole number: the k-th score
itself. A last pass fetches the rows that reach it. What moves between tasks is counts and
results, never scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.llm.inputs import durable
from streamkit.llm.vectors import exact, integer_matrix, usable_vectors
from streamkit.session import job_dir

# A block of queries is sent to every task, which holds QUERIES x BINS counts (16 MB).
QUERIES = 2048
BINS = 1024
# Scores that a task holds at a time.
SCORES = 2_000_000


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, *, id: str = "vec_id",
                       vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """For every row that ``is_query`` selects, the ``k`` other rows with the highest inner product.

    Components count as ``floor(scale * x)``, so scores are whole numbers. Returns ``query_id``,
    ``rank`` (from 1), ``id``'s column and ``score``; ties go to the smaller id. Queries with
    fewer than ``k`` other rows get all of them; an empty table gives no rows.

    Rows take no part when their id is null, or their vector is null or holds null or
    non-finite components. Of two vectors of different lengths the shorter counts as filled up
    with zeros. Where an id occurs more than once, each of its rows is found, and asks, on its own, but
    never finds a row with its own id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors.filter(F.col(id).isNotNull()), id, vector,
                          asks=F.coalesce(is_query, F.lit(False))).withColumn("id", F.col("id").cast("long"))
    longest = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.floor(x * scale).cast("double") ** 2)
    facts = rows.agg(F.count_if("asks").alias("queries"), F.max(longest).alias("longest"),
                     F.max(F.when(F.col("asks"), F.size("vector"))).alias("width")).first()
    asked = rows.filter("asks").select("id", "vector").repartition(max(1, -(-facts["queries"] // QUERIES)))
    blocks = durable(asked.mapInArrow(_pack(scale, facts["width"] or 0), "ids binary, matrix binary"))
    folder = job_dir(spark, "top_inner_products")
    schema = f"query_id long, rank int, `{id}` long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in blocks.toLocalIterator():
        found = _search(rows.select("id", "vector"), block, k, scale, facts["longest"])
        found.toDF("query_id", "rank", id, "score").write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _pack(scale: int, width: int):
    """Blocks of at most QUERIES queries, one row a block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch["id"].to_numpy(), integer_matrix(batch["vector"], scale, width)) for batch in batches]
        if not parts:
            return
        ids, matrix = map(np.concatenate, zip(*parts))
        for start in range(0, len(ids), QUERIES):
            block = slice(start, start + QUERIES)
            yield pa.RecordBatch.from_pydict({"ids": pa.array([ids[block].tobytes()], pa.binary()),
                                              "matrix": pa.array([matrix[block].tobytes()], pa.binary())})
    return pack


def _search(rows: DataFrame, block, k: int, scale: int, longest: float) -> DataFrame:
    """``query_id, rank, id, score`` of one block's queries."""
    ids = np.frombuffer(block["ids"], np.int64)
    queries = np.frombuffer(block["matrix"]).reshape(len(ids), -1)
    # No score lies beyond the product of the longest lengths.
    reach = int(np.sqrt(longest * (queries ** 2).sum(1).max())) + 1
    queries = exact(queries, reach)
    scored = _scorer(ids, queries, scale)
    low = np.full(len(ids), -reach, np.int64)   # the k-th score lies in [low, low + span)
    rest = np.full(len(ids), k)                 # and is the rest-th highest in there
    span = 2 * reach + 1
    while span > 1:
        width = -(-span // BINS)
        counts = (rows.mapInArrow(_count(scored, low, rest, span, width), "query int, rest long, bin int, n long")
                  .groupBy("query", "rest", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        hits = (counts.withColumn("reached", F.sum("n").over(down))
                .filter("reached >= rest and reached - n < rest")
                .select("query", "bin", F.expr("reached - n")).collect())
        for query, bin, above in hits:
            low[query] += bin * width
            rest[query] -= above
        # Queries without k scores keep the lowest bound: all their scores lie above it.
        span = width
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(_fetch(scored, low, k), "query int, query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _scorer(ids: np.ndarray, queries: np.ndarray, scale: int):
    """Scores of Arrow batches, some rows at a time: the rows' ids, a matrix with a row for each
    of them and a column for each query, and where a row has a query's own id."""
    def score(batches: Iterator[pa.RecordBatch]):
        step = max(1, SCORES // len(ids))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                names = part["id"].to_numpy()
                matrix = integer_matrix(part["vector"], scale, queries.shape[1]).astype(queries.dtype)
                own = np.zeros((len(names), len(ids)), bool)
                asking = np.isin(names, ids)
                own[asking] = names[asking, None] == ids
                yield names, (matrix @ queries.T).astype(np.int64), own
    score.ids = ids
    return score


def _count(scored, low: np.ndarray, rest: np.ndarray, span: int, width: int):
    """How many scores each bin of ``width`` from ``low`` holds, from the highest bin down to the
    one where this task alone reaches the wanted rank: the k-th of all rows is no lower."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = -(-span // width)
        counts = np.zeros(len(low) * bins, np.int64)
        first = np.arange(len(low)) * bins
        for _, scores, own in scored(batches):
            scores -= low
            inside = (scores >= 0) & (scores < span) & ~own
            counts += np.bincount((scores // width + first)[inside], minlength=len(counts))
        counts = counts.reshape(len(low), bins)
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        query, bin = np.nonzero((counts > 0) & (above < rest[:, None]))
        yield pa.RecordBatch.from_pydict({"query": query.astype(np.int32), "rest": rest[query],
                                          "bin": bin.astype(np.int32), "n": counts[query, bin]})
    return count


def _fetch(scored, least: np.ndarray, k: int):
    """The rows that score at least ``least``; of ties, no more than k from each task."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)       # query, score, id
        for names, scores, own in scored(batches):
            row, query = np.nonzero((scores >= least) & ~own)
            kept = np.concatenate([kept, [query, scores[row, query], names[row]]], axis=1)
            kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
            start = np.searchsorted(kept[0], kept[0])
            kept = kept[:, np.arange(kept.shape[1]) - start < k]
        yield pa.RecordBatch.from_pydict({"query": kept[0].astype(np.int32), "query_id": scored.ids[kept[0]],
                                          "id": kept[2], "score": kept[1]})
    return fetch

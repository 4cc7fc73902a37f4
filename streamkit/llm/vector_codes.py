"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of all others, sorted by
their distance from it. A vector starts at some entry and walks down that entry's list; on
meeting a nearer entry it goes on with that one's list. It skips entries it has met and stops
where the list passes twice its own distance from the current entry: what follows is farther
from the vector than the current entry is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.vectors import exact, integer_matrix, usable_vectors

# Neighbours that a vector looks at before it may change lists.
STEP = 16


def squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", difference, difference)


class NeighbourLists:
    """One codebook with the neighbour list of each entry."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.stack([squared(entries - entry) for entry in entries]).astype(float)
        order = np.argsort(gaps, axis=1, kind="stable")
        # A step may reach past a list's end: what lies there is infinitely far.
        self.order = np.pad(order, ((0, 0), (0, STEP)))
        self.gaps = np.pad(np.take_along_axis(gaps, order, 1), ((0, 0), (0, STEP)), constant_values=np.inf)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry, the first of equally near ones, and its squared distance."""
        best = np.zeros(len(rows), np.int64)
        distance = squared(rows - self.entries[0])
        met = np.zeros((len(rows), len(self.entries)), bool)
        met[:, 0] = True
        place = np.zeros(len(rows), np.int64)
        walking = np.arange(len(rows))
        while len(walking):
            now, far = best[walking], distance[walking]
            ahead = place[walking, None] + np.arange(STEP)
            other = self.order[now[:, None], ahead]
            near = self.gaps[now[:, None], ahead] <= 4 * far[:, None]
            row, step = np.nonzero(near & ~met[walking[:, None], other])
            entry = other[row, step]
            met[walking[row], entry] = True
            found = np.full(near.shape, np.inf)
            found[row, step] = squared(rows[walking[row]] - self.entries[entry])
            least = found.min(1)
            first = np.where(found == least[:, None], other, len(self.entries)).min(1)
            better = (least < far) | ((least == far) & (first < now))
            moved = walking[better]
            best[moved], distance[moved] = first[better], least[better]
            place[walking] += STEP
            place[moved] = 0
            walking = walking[better | near[:, -1]]
        return best, distance


@dataclass
class Codebooks:
    """One array of entries for each part of the vectors; components are ``floor(scale * x)``."""

    entries: list[np.ndarray]
    scale: int

    @property
    def width(self) -> int:
        """Components of a whole vector."""
        return sum(part.shape[1] for part in self.entries)

    def assign(self, batches: Iterator[pa.RecordBatch]):
        """For each batch and part: the batch, the part's number and components, the nearest
        entries and their squared distances."""
        lists = {}
        for batch in batches:
            matrix = integer_matrix(batch["vector"], self.scale, self.width)
            largest = max([np.abs(matrix).max(initial=0)] + [np.abs(part).max(initial=0) for part in self.entries])
            matrix = exact(matrix, 16 * self.width * largest ** 2)
            for number, rows in enumerate(np.split(matrix, len(self.entries), axis=1)):
                key = number, matrix.dtype
                if key not in lists:
                    lists[key] = NeighbourLists(self.entries[number].astype(matrix.dtype))
                yield batch, number, rows, *lists[key].nearest(rows)


def fit_codebooks(vectors: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4,
                  id: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> Codebooks | None:
    """Codebooks for ``parts`` equal parts of the vectors, learnt from all rows.

    They start as the ``entries`` rows with the smallest ids (null ids last, ties by vector; fewer
    if the table is smaller). Each round assigns every part to its nearest entry and moves the entry to
    the mean of its parts, rounded down. Entries without parts stay. Rows whose vector is null or holds
    null or non-finite components take no part; shorter vectors count as filled up with zeros. None if
    no row is left.
    """
    rows = usable_vectors(vectors, id, vector)
    seeds = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()
    if not len(seeds):
        return None
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    start = integer_matrix(seeds["vector"].combine_chunks(), scale, max(1, -(-longest // parts)) * parts)
    books = Codebooks(np.split(start, parts, axis=1), scale)
    for _ in range(rounds):
        totals = (rows.select("vector").mapInArrow(_add_up(books), "part int, entry int, n long, total array<long>")
                  .select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
                  .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                  .toArrow())
        part, entry, place, total, n = (totals[name].to_numpy() for name in ("part", "entry", "place", "total", "n"))
        moved = [book.copy() for book in books.entries]
        for number, book in enumerate(moved):
            own = part == number
            book[entry[own], place[own]] = total[own] // n[own]
        books = Codebooks(moved, scale)
    return books


def _add_up(books: Codebooks):
    """This task's number of parts, and their sum, for each entry."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(book.shape, np.int64) for book in books.entries]
        counts = [np.zeros(len(book), np.int64) for book in books.entries]
        for _, number, rows, nearest, _ in books.assign(batches):
            np.add.at(sums[number], nearest, rows.astype(np.int64))
            counts[number] += np.bincount(nearest, minlength=len(counts[number]))
        for number, (total, n) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({
                "part": np.full(len(used), number, np.int32), "entry": used.astype(np.int32), "n": n[used],
                "total": pa.array(list(total[used]), pa.list_(pa.int64()))})
    return add_up


def encode_vectors(vectors: DataFrame, books: Codebooks, *, id: str = "vec_id", vector: str = "embedding",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """``id``'s column, ``code`` (one byte a part: the number of its nearest entry), ``error`` (the squared
    distance between the vector and its entries) and the columns named in ``carry``.

    One row for each usable vector, repeated ones included; see :func:`fit_codebooks`.
    """
    kept = {f"carry_{number}": F.col(name) for number, name in enumerate(carry)}
    rows = usable_vectors(vectors, id, vector, **kept)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, error = [], 0
        for batch, number, _, nearest, distance in books.assign(batches):
            codes, error = codes + [nearest.astype(np.uint8)], error + distance.astype(np.int64)
            if number == len(books.entries) - 1:
                whole = [code.tobytes() for code in np.stack(codes, axis=1)]
                plain = batch.drop_columns("vector")
                yield pa.RecordBatch.from_arrays(
                    [*plain.columns, pa.array(whole, pa.binary()), pa.array(error)],
                    [*plain.schema.names, "code", "error"])
                codes, error = [], 0

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.drop("vector").schema)
    return (rows.mapInArrow(encode, f"{types}, code binary, error long")
            .select(F.col("id").alias(id), "code", "error",
                    *[F.col(short).alias(name) for short, name in zip(kept, carry)]))

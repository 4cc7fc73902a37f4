"""Search and compression of vectors against brute force in whole numbers."""

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkit.llm import queries, top_search, vector_codes
from streamkit.llm.top_search import top_inner_products
from streamkit.llm.vector_codes import NeighbourLists, encode_vectors, fit_codebooks

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def _vectors(n=600, width=8, seed=1):
    """Random rows with repeated vectors and ids, unusable vectors and null labels."""
    random = np.random.default_rng(seed)
    rows = [(i, [float(np.float32(x)) for x in random.normal(size=width)], int(i % 3), "x") for i in range(n)]
    rows += [(1000 + i, rows[i % 4][1], None, None) for i in range(60)]
    rows += [(2000, None, 1, "x"), (2100, [None] * width, 1, "x"), (2200, [math.nan] * width, 1, "x"),
             (2300, [math.inf] + [0.0] * (width - 1), 1, "x"), (5, rows[9][1], 2, "x")]
    return rows


def _usable(rows, width=8):
    for vec_id, vector, label, _ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            yield vec_id, [math.floor(1024 * x) for x in vector] + [0] * (width - len(vector)), label


def _brute_top(rows, k):
    usable = list(_usable(rows))
    out = []
    for query, a, _ in usable:
        if query is not None and query % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), other) for other, b, _ in usable
                            if other is not None and other != query)
            out += [(query, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [3, 2048])
def test_top_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_search, "QUERIES", block)
    rows = _vectors() + [(None, [1.0] * 8, 1, "x"), (3100, [], 1, "x"), (3200, [0.5, 0.25], 1, "x"),
                         (3300, [3000.0] * 8, 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = top_inner_products(table, F.col("vec_id") % 100 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == _brute_top(rows, 7)


def test_top_search_of_small_tables(spark):
    rows = _vectors(20)[:3]
    for table in (rows, rows[:1], []):
        found = top_inner_products(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 100 == 0)
        assert sorted(map(tuple, found.collect())) == _brute_top(table, 10)


def test_large_components_stay_exact(spark):
    """Products beyond 53 bits, where doubles would round."""
    rows = [(0, [2.0 ** 18, 1.0], 0, ""), (1, [2.0 ** 18, 1.0], 0, ""), (2, [2.0 ** 18, 2.0], 0, "")]
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 2, 2 ** 56 + 2 ** 21), (0, 2, 1, 2 ** 56 + 2 ** 20)]


def _brute_books(usable, parts, entries, rounds, width=8):
    size = width // parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    books = [[cut(v, p) for _, v, _ in sorted(usable, key=key)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = collections.defaultdict(list)
            for _, v, _ in usable:
                members[nearest(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(xs) // len(xs) for xs in zip(*members[i])] if i in members else entry
                        for i, entry in enumerate(book)]
    return books, [[nearest(cut(v, p), books[p]) for p in range(parts)] for _, v, _ in usable]


def test_vector_codes_equal_brute_force(spark):
    rows = _vectors(200)
    usable = list(_usable(rows))
    books, found = _brute_books(usable, 4, 30, 3)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    fitted = fit_codebooks(table, parts=4, entries=30, rounds=3)
    assert [part.tolist() for part in fitted.entries] == books
    codes = encode_vectors(table, fitted, carry=("score",)).collect()
    assert codes[0].asDict().keys() == {"vec_id", "code", "error", "score"}
    assert sorted((row.vec_id, bytes(row.code), row.error) for row in codes) == sorted(
        (vec_id, bytes(i for _, i in near), sum(d for d, _ in near)) for (vec_id, _, _), near in zip(usable, found))


def test_vector_code_report(spark, scratch):
    rows = _vectors(300)
    usable = list(_usable(rows))
    books, found = _brute_books(usable, 4, 256, 4)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    by_label = collections.Counter()
    for (_, _, label), near in zip(usable, found):
        by_label[label] += sum(d for d, _ in near)
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    assert sorted(map(tuple, queries.vector_codes(spark, scratch).collect())) == sorted(
        (vec_id, "".join(f"{i:02x}" for _, i in near), sum(d for d, _ in near), by_label[label],
         hashlib.sha256(numbers.encode()).hexdigest()) for (vec_id, _, label), near in zip(usable, found))


def test_no_usable_vectors(spark, scratch):
    spark.createDataFrame([(1, None, 1, "x")], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.vector_codes(spark, scratch).collect() == []
    assert queries.nearest_vectors(spark, scratch).collect() == []


def test_neighbour_lists_find_the_first_nearest_entry(monkeypatch):
    random = np.random.default_rng(3)
    for step in (1, 16):
        monkeypatch.setattr(vector_codes, "STEP", step)
        for entries in (1, 5, 200):
            book = random.integers(-3, 4, (entries, 3)).astype(float)   # many ties and repeated entries
            rows = random.integers(-4, 5, (500, 3)).astype(float)
            gaps = ((rows[:, None] - book) ** 2).sum(2)
            best, distance = NeighbourLists(book).nearest(rows)
            assert (best == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()

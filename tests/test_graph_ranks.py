"""Ranks and distances on random graphs against exact solutions."""

import random

import numpy as np
import pytest

from streamkit.operators.graph import distances_to, graph_from_tables, pagerank


def _graph(spark, vertices, edges):
    return graph_from_tables(spark.createDataFrame([(v, "v", 1) for v in vertices], "id long, name string, weight int"),
                             spark.createDataFrame(edges, "src long, dst long, weight int"))


def _random_edges(seed, n):
    """Dead ends, self-loops, repeated edges, a hub and edges that end at no vertex."""
    random.seed(seed)
    edges = [(random.randrange(n * 2 // 3), random.choice([0, random.randrange(n + 2)]), random.randrange(-1, 20))
             for _ in range(3 * n)]
    return edges + edges[:n // 2] + [(k, k, 1) for k in range(0, n, 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_equals_the_exact_solution(spark, seed):
    n = 60
    edges = _random_edges(seed, n)
    inside = [(a, b) for a, b, _ in edges if a < n and b < n]
    step = np.zeros((n, n))
    for a, b in inside:
        step[b, a] += 1
    out = step.sum(0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    found = {row.id: row["rank"] for row in pagerank(_graph(spark, [*range(n), 5, 5], edges)).collect()}
    assert len(found) == n and sum(found.values()) == pytest.approx(1)
    assert all(abs(found[v] - exact[v]) < 0.001 * exact[v] for v in range(n))


def test_pagerank_of_two_vertices_and_of_none(spark):
    found = {row.id: round(row["rank"], 4) for row in pagerank(_graph(spark, [1, 2], [(1, 2, 9)])).collect()}
    assert found == {1: 0.3509, 2: 0.6491}
    assert pagerank(_graph(spark, [], [])).collect() == []


def test_pagerank_needs_few_rounds(spark, monkeypatch):
    """Each round moves all scores, so rounds set how much is shuffled and written."""
    frame, kept = type(spark.range(0)), []
    plain = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: kept.append(df) or plain(df, *a))
    n = 60
    random.seed(4)
    pagerank(_graph(spark, range(n), [(a, random.randrange(n), 1) for a in range(n) for _ in range(5)]))
    assert 3 <= len(kept) <= 18  # plain rounds: over 40


def test_distances_equal_a_plain_search(spark):
    n = 60
    edges = _random_edges(3, n)
    best = {1: 0}
    for _ in range(n):
        for a, b, cost in edges:
            if cost >= 0 and a < n and b in best and best[b] + cost < best.get(a, 1e9):
                best[a] = best[b] + cost
    found = {row.id: row.distance for row in distances_to(_graph(spark, range(n), edges), 1).collect()}
    assert found == {v: best.get(v) for v in range(n)}


def test_distances_of_a_small_graph(spark):
    g = _graph(spark, [1, 2, 3, 4], [(2, 1, 9), (2, 3, 4), (3, 1, 2), (1, 4, 1)])
    assert {(row.id, row.distance) for row in distances_to(g, 1).collect()} == {(1, 0), (2, 6), (3, 2), (4, None)}
    assert {row.distance for row in distances_to(g, 77).collect()} == {None}

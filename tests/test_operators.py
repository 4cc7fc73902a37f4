"""Golden cases for the general-purpose operators on small built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamkit.operators.combine import connect_comap, union_streams, window_join
from streamkit.operators.graph import graph_counts, graph_from_tables, vertex_degrees
from streamkit.operators.text import (
    explode_multivalue, extract_field, normalize_text, split_route, starts_with_a,
)

from .tables import at, utc


def test_extract_and_explode_fields(spark):
    df = spark.createDataFrame([(0, "ann, java\tscala"), (1, "bo,java\t\tsql\t"), (2, "cy"), (3, "di,")],
                               "seq long, value string")
    fields = extract_field(df, "value", out="list")
    assert sorted((r.seq, r.list) for r in fields.collect()) == [(0, "java\tscala"), (1, "java\t\tsql")]
    items = explode_multivalue(fields.select("seq", "list"), "list")
    assert sorted((r.seq, r.pos, r.item) for r in items.collect()) == [
        (0, 0, "java"), (0, 1, "scala"), (1, 0, "java"), (1, 1, ""), (1, 2, "sql")]


def test_normalize_and_route(spark):
    df = spark.createDataFrame([("apple",), ("Apple",), (" ant",), ("",), ("\tAbc ",)], "value string")
    assert [r.cleaned for r in normalize_text(df).collect()] == ["apple", "apple", "ant", "", "abc"]
    routes = split_route(df, {"Awords": starts_with_a("value")}, "Others")
    assert [r.value for r in routes["Awords"].collect()] == ["apple"]
    assert routes["Others"].count() == 4


def test_two_input_operators(spark):
    left = spark.createDataFrame([("2 4", at(1), 6.0), ("1 2 3", at(2), 6.0), ("2 4", at(12), 6.0)],
                                 "line string, ts timestamp, sum double")
    right = spark.createDataFrame([("2 4", at(3), 8.0), ("2 4", at(4), 8.0)],
                                  "line string, ts timestamp, product double")
    joined = window_join(left, right, ["line"], "ts", "10 seconds")
    assert sorted((r.line, r.window.start, r.sum, r.product) for r in joined.collect()) == [
        ("2 4", utc(0), 6.0, 8.0), ("2 4", utc(0), 6.0, 8.0)]
    both = union_streams(left.select("line"), right.select("line"), right.select("line"))
    assert both.count() == 7
    tagged = connect_comap(left, right, [F.col("line"), F.col("sum").alias("x")],
                           [F.col("line"), F.col("product").alias("x")])
    assert sorted((r.origin, r.x) for r in tagged.collect()) == [
        ("left", 6.0), ("left", 6.0), ("left", 6.0), ("right", 8.0), ("right", 8.0)]


def test_graph_tables(spark):
    v = spark.createDataFrame([(1, "ann", 10), (2, "bob", 20), (2, "bob", 20)], "id long, name string, weight int")
    e = spark.createDataFrame([(1, 2, 5), (2, 9, 1), (1, 1, 3)], "src long, dst long, weight int")
    g = graph_from_tables(v, e)
    row = graph_counts(g).first()
    assert (row.n_vertices, row.n_edges) == (3, 3)
    assert sorted(tuple(r) for r in vertex_degrees(g).collect()) == [(1, 2, 1), (2, 1, 1)]

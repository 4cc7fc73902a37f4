"""Jobs over the graph files (pipe-separated vertices, comma-separated edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators import graph as g
from streamkit.operators.parsing import EDGE_LINE, VERTEX_LINE, parse_delimited
from streamkit.sources.tables import read_table


def lenient_vertex_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed vertices ``id, name, weight``; invalid lines skipped silently."""
    return parse_delimited(read_table(spark, base, "vertex_lines").select("value"), VERTEX_LINE)


def lenient_edge_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed edges ``src, dst, weight``; invalid lines skipped silently."""
    return parse_delimited(read_table(spark, base, "edge_lines").select("value"), EDGE_LINE)


def load_graph(spark: SparkSession, base: str) -> g.Graph:
    return g.graph_from_tables(lenient_vertex_scan(spark, base), lenient_edge_scan(spark, base))


def graph_vertex_edge_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vertex and edge counts of the graph built from the two files."""
    return g.graph_counts(load_graph(spark, base))


def vertex_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Out- and in-degree of every distinct vertex id."""
    return g.vertex_degrees(load_graph(spark, base))


def dangling_edges(spark: SparkSession, base: str) -> DataFrame:
    """Valid edges whose source or target is not a vertex."""
    return g.dangling_edges(load_graph(spark, base))


def graph_connected_components(spark: SparkSession, base: str) -> DataFrame:
    """Which vertices hang together: each vertex with the smallest id in its component.
    Edges that end at no vertex link nothing."""
    ids = lenient_vertex_scan(spark, base).select("id").distinct()
    links = lenient_edge_scan(spark, base).select("src", "dst")
    for end in ("src", "dst"):
        links = links.join(ids.withColumnRenamed("id", end), end, "left_semi")
    found = g.connected_components(links)
    return ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def graph_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """How important each vertex is, going by the importance of those that link to it."""
    return g.pagerank(load_graph(spark, base))


def graph_shortest_paths(spark: SparkSession, base: str) -> DataFrame:
    """How cheaply each vertex reaches the main hub, vertex 1; null where no path leads there."""
    return g.distances_to(load_graph(spark, base), 1)

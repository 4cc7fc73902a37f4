"""Graphs as a vertex table and an edge table.

Vertices are ``id, value = struct(name, weight)``; edges are ``src, dst, weight``.
Nothing is de-duplicated and edges may point at ids without a vertex, as in the
files they come from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.session import shared_dir


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def graph_from_tables(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph from typed vertex rows ``id, name, weight`` and edge rows."""
    return Graph(
        vertices=vertices.select("id", F.struct("name", "weight").alias("value")),
        edges=edges.select("src", "dst", "weight"),
    )


def graph_counts(g: Graph) -> DataFrame:
    """One row: ``n_vertices, n_edges`` (row counts, nothing de-duplicated).

    Both tables are tagged and counted in one aggregate, with no join.
    """
    tagged = (g.vertices.select(F.lit(1).alias("_v"), F.lit(0).alias("_e"))
              .unionByName(g.edges.select(F.lit(0).alias("_v"), F.lit(1).alias("_e"))))
    return tagged.agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("n_vertices"),
                      F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("n_edges"))


def vertex_degrees(g: Graph) -> DataFrame:
    """``id, out_degree, in_degree`` for every distinct vertex id.

    Each edge becomes two endpoint rows, counted in one partially aggregated
    ``groupBy``; hub vertices are pre-counted per task before the shuffle. The
    distinct vertex ids and the degree table are both hash-partitioned by id,
    so the final join needs no further exchange.
    """
    ends = g.edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    degrees = ends.groupBy("id").agg(F.sum("o").cast("long").alias("out_degree"),
                                     F.sum("i").cast("long").alias("in_degree"))
    ids = g.vertices.select("id").distinct()
    return (ids.join(degrees, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def dangling_edges(g: Graph) -> DataFrame:
    """Edges whose ``src`` or ``dst`` matches no vertex, with ``missing`` =
    ``src``, ``dst`` or ``both``; repeated edges stay repeated.

    Two left joins against the distinct ids; edges into hub vertices make skewed
    join keys, which adaptive execution splits (skew-join handling).
    """
    ids = g.vertices.select("id").distinct()
    src_ok = ids.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok"))
    dst_ok = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok"))
    checked = g.edges.join(src_ok, "src", "left").join(dst_ok, "dst", "left")
    s_missing, d_missing = F.col("_src_ok").isNull(), F.col("_dst_ok").isNull()
    return (checked.filter(s_missing | d_missing)
            .select("src", "dst", "weight",
                    F.when(s_missing & d_missing, "both").when(s_missing, "src")
                    .otherwise("dst").alias("missing")))


def _neighbours_to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of it and its neighbours."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return (both.filter(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = (links.join(least, "src").filter(F.col("dst") != F.col("_least"))
             .select(F.col("dst").alias("src"), F.col("_least").alias("dst")))
    return moved.unionByName(least.select("src", F.col("_least").alias("dst"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links(src, dst)`` that has a link to another
    one, directions ignored; ``component`` is the smallest id reachable.

    Every round ties nodes to smaller neighbours until each group is a star around its
    smallest node, which takes a number of rounds logarithmic in the longest path. The
    links of a round go to the shared checkpoint folder; only a count and a checksum
    reach the driver. Nodes with very many links are split by adaptive skew joins.
    """
    shared_dir(links.sparkSession)
    links = (links.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == seen:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct())
        seen = state
        links = _smaller_to_smallest(_neighbours_to_smallest(links)).checkpoint()


def _between_vertices(g: Graph) -> tuple[DataFrame, DataFrame]:
    """Distinct vertex ids, and the edges whose ends are both among them."""
    ids = g.vertices.select("id").distinct()
    edges = g.edges
    for end in ("src", "dst"):
        edges = edges.join(ids.withColumnRenamed("id", end), end, "left_semi")
    return ids, edges


RESCALED_ROUNDS = 12


def pagerank(g: Graph, damping: float = 0.85, tolerance: float = 0.0004) -> DataFrame:
    """``id, rank`` of every vertex: how often a reader who follows random edges is there.

    With probability ``1 - damping``, or at a vertex that no edge leaves, the reader jumps to any
    vertex. Ranks add up to 1. Repeated edges and self-loops count, weights don't; edges that end at no
    vertex are left out.

    Jumps reach all vertices alike. So the ranks are in proportion to the solution of
    ``score(v) = 1 + damping * (shares of the scores of the vertices that link to v)``, which needs no
    total over the dead ends in every round. Once no score changes by more than ``tolerance``, each is
    exact to that fraction of itself: the changes left are at most ``tolerance`` times what
    the constant 1 brings about.

    The first rounds also multiply all scores by the factor with which their sum fits the equation,
    since that sum is what plain rounds approach most slowly. Later rounds are plain, so that they
    come to an end on any graph. The links are dealt out by ``src`` once and stay where they are.
    """
    spark = g.vertices.sparkSession
    shared_dir(spark)
    ids, edges = _between_vertices(g)
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    leaving = links.groupBy("src").agg(F.sum("n").alias("leaving"))
    shares = (links.join(leaving, "src").select("src", "dst", (damping * F.col("n") / F.col("leaving")).alias("share"))
              .checkpoint().repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist())
    scores = ids.withColumn("score", F.lit(1.0)).checkpoint()
    change, number = 1.0, 0
    while change > tolerance:
        given = (shares.join(scores.withColumnRenamed("id", "src"), "src")
                 .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("score")).alias("given")))
        passed = scores.join(given, "id", "left").select(
            "id", "score", F.coalesce("given", F.lit(0.0)).alias("given")).checkpoint()
        gain = F.col("given") - F.col("score")
        n, total_gain, least, most = passed.agg(F.count(F.lit(1)), F.sum(gain), F.min(gain), F.max(gain)).first()
        if not n:
            break
        factor = -n / total_gain if number < RESCALED_ROUNDS else 1.0
        change = max(abs(1 + factor * least), abs(1 + factor * most))
        scores = passed.select("id", (1 + factor * F.col("given")).alias("score"))
        number += 1
    shares.unpersist()
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("id", (F.col("score") / F.lit(total)).alias("rank"))


def distances_to(g: Graph, target: int) -> DataFrame:
    """``id, distance`` of every vertex: the least summed weight of a chain of edges from it to
    ``target``, null where no chain leads there.

    Edges with a negative weight or an end that is no vertex are left out. Each round goes one
    edge further back, but only from vertices whose distance has just become shorter.
    """
    shared_dir(g.vertices.sparkSession)
    ids, edges = _between_vertices(g)
    steps = (edges.filter("weight >= 0").groupBy("src", "dst")
             .agg(F.min(F.col("weight").cast("long")).alias("cost")).checkpoint())
    known = ids.filter(F.col("id") == target).select("id", F.lit(0).cast("long").alias("distance"),
                                                     F.lit(True).alias("shorter")).checkpoint()
    while not known.filter("shorter").isEmpty():
        further = (steps.join(known.filter("shorter").select(F.col("id").alias("dst"), "distance"), "dst")
                   .groupBy(F.col("src").alias("id")).agg(F.min(F.col("distance") + F.col("cost")).alias("found")))
        better = F.col("found").isNotNull() & (F.col("distance").isNull() | (F.col("found") < F.col("distance")))
        known = known.drop("shorter").join(further, "id", "full_outer").select(
            "id", F.least("distance", "found").alias("distance"), better.alias("shorter")).checkpoint()
    return ids.join(known.drop("shorter"), "id", "left")

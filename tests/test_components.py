"""Connected components against a plain search. The graphs are made up for the tests."""

import random

from streamkit.operators.graph import connected_components
from streamkit.plans.graph import graph_connected_components


def test_long_paths_and_hubs(spark):
    draw = random.Random(1)
    links = [(k, k + 1) for k in range(0, 60)] + [(500, k) for k in range(501, 560)]
    links += [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(90)] + [(7, 7), (2000, 2000)]
    label = {x: x for link in links for x in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    draw.shuffle(links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()}
    alone = {x for x in label if all(a == b for a, b in links if x in (a, b))}
    assert got == {x: c for x, c in label.items() if x not in alone}


def test_edges_to_missing_vertices_link_nothing(spark, scratch):
    for name, values in {"vertex_lines": [f"{k}|v|1" for k in (1, 2, 3, 5, 8, 8)] + ["x|v|1"],
                         "edge_lines": ["3,2,1", "5,3,1", "8,9,1", "1,9,1", "1,2"]}.items():
        spark.createDataFrame([(v,) for v in values], "value string").write.parquet(f"{scratch}/{name}.parquet")
    got = sorted(tuple(r) for r in graph_connected_components(spark, scratch).collect())
    assert got == [(1, 1), (2, 2), (3, 2), (5, 2), (8, 8)]

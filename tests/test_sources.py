"""Sources: text scans with arrival numbers, lenient delimited scans, JSON streams,
and the polling data source."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from streamkit.operators.graph import graph_counts, graph_from_tables
from streamkit.operators.parsing import EDGE_LINE, VERTEX_LINE
from streamkit.sources.json_feed import json_feed_stream
from streamkit.sources.quotes import quote_feed_source
from streamkit.sources.text import csv_scan_lenient, text_scan
from streamkit.streaming.runner import available_now, run_until_drained


def write_lines(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_text_scan_numbers_lines_in_file_order(spark, scratch):
    first = [f"a{i} " + "x" * (i % 17) for i in range(3000)]
    second = [f"b{i}" for i in range(2000)] + ["", "  ", "ünïcode"]
    write_lines(f"{scratch}/in/part-1.txt", first)
    write_lines(f"{scratch}/in/part-2.txt", second)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")  # many splits per file
    try:
        rows = text_scan(spark, f"{scratch}/in").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.seq, r.value) for r in rows) == list(enumerate(first + second))


def test_lenient_scans_then_graph_counts(spark, scratch):
    write_lines(f"{scratch}/v/vertices.txt", ["1|ann|10", "2|bob|20", "2|bob|20", "x|bad|1", "3|cy"])
    write_lines(f"{scratch}/e/edges.txt", ["1,2,5", "2,9,1", "1,x,1"])
    g = graph_from_tables(csv_scan_lenient(spark, f"{scratch}/v", VERTEX_LINE),
                          csv_scan_lenient(spark, f"{scratch}/e", EDGE_LINE))
    row = graph_counts(g).first()
    assert (row.n_vertices, row.n_edges) == (3, 2)
    assert g.vertices.filter("id = 2").first().value.asDict() == {"name": "bob", "weight": 20}


def test_json_feed_stream_types_posts(spark, scratch):
    # Made-up posts for the test, one of them cut off mid-document.
    docs = [json.dumps({"id": 1, "created_at": "2026-11-02T08:00:37.843Z", "lang": "en", "text": "hi",
                        "user": {"id": 7, "handle": "ann", "location": "Bern"}}),
            json.dumps({"id": 1.5, "user": None}), '{"user": {"id": "x"', "{}"]
    write_lines(f"{scratch}/posts/a.json", docs)
    stream = json_feed_stream(spark, f"{scratch}/posts")
    writer = stream.writeStream.format("parquet").option("path", f"{scratch}/out")
    run_until_drained(available_now(writer, f"{scratch}/ckpt"))
    rows = {r.value: r for r in spark.read.parquet(f"{scratch}/out").collect()}
    first = rows[docs[0]]
    assert (first.id, first.user_id, first.handle, first.location, first._valid) == (1, 7, "ann", "Bern", True)
    assert first.created_at is not None
    assert rows[docs[1]].id is None and rows[docs[1]]._valid
    assert not rows[docs[2]]._valid and rows[docs[3]]._valid


def made_up_quote(symbol: str, poll_no: int):
    """Deterministic made-up price service: every seventh poll fails."""
    if poll_no % 7 == 3:
        return None
    return 100.0 + poll_no, 99.0 + len(symbol)


def test_quote_source_batch_and_stream(spark, scratch):
    spark.dataSource.register(quote_feed_source(made_up_quote))
    options = {"symbols": "AA,BBB,C", "max_polls": "20", "shards": "2"}
    batch = spark.read.format("quote_feed").options(**options).load()
    expected = [(s, n, 100.0 + n, 99.0 + len(s)) for s in ["AA", "BBB", "C"] for n in range(20) if n % 7 != 3]
    assert sorted(tuple(r) for r in batch.collect()) == sorted(expected)

    stream = spark.readStream.format("quote_feed").options(**options).load()
    writer = stream.writeStream.format("parquet").option("path", f"{scratch}/q")
    run_until_drained(available_now(writer, f"{scratch}/qckpt"))
    run_until_drained(available_now(writer, f"{scratch}/qckpt"))  # a restart adds nothing
    got = spark.read.parquet(f"{scratch}/q").select("symbol", "poll_no", "price", "prev_close")
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert got.groupBy("symbol", "poll_no").count().filter(F.col("count") > 1).count() == 0


def test_lines_end_at_line_feeds_alone(spark, scratch):
    """Numbers run on over files, whatever pieces they are read in."""
    import os

    from streamkit.sources.text import text_scan

    os.mkdir(f"{scratch}/feed")
    for name, text in (("a", "b\n\na\r\n"), ("b", "b\rb\n c\n"), ("c", "")):
        with open(f"{scratch}/feed/{name}.txt", "w", newline="") as file:
            file.write(text)
    expected = ["b", "", "a\r", "b\rb", " c"]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for pieces in (size, "3b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", pieces)
        found = text_scan(spark, f"{scratch}/feed", "line_no", "\n").orderBy("line_no").collect()
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert [tuple(row) for row in found] == list(enumerate(expected))

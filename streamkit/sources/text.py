"""Plain text inputs: bounded scans with arrival numbers, and line streams.

Text files carry no line number. :func:`text_scan` derives one from file order:
each line's position inside its file split, plus the number of lines in all
earlier splits (files by path, splits by byte offset). The per-split line
counts form a table with one row per split, so the prefix over it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.operators.parsing import Layout, parse_delimited


def text_scan(spark: SparkSession, path: str, seq: str = "seq", line_end: str | None = None) -> DataFrame:
    """Bounded read of text files under ``path``: ``seq, value``, one row per line.

    ``seq`` numbers lines 0, 1, ... in (file path, position) order. Rows keep the
    scan's partitioning; only the one-row-per-split table is gathered for the prefix.
    Lines end at ``line_end``, by default at a line feed, a carriage return or both.
    """
    raw = spark.read.text(path, lineSep=line_end).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    splits = raw.groupBy("_file", "_block").agg(F.min("_row").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    # One row per file split: a small table, ordered in one task.
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, ["_file", "_block"])
            .select((F.col("_offset") + F.col("_row") - F.col("_first")).alias(seq), "value"))


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of the text files arriving under ``path``: ``value, file, modified``.

    Lines keep no global number (a stream has no total order); ``file`` and
    ``modified`` tell where each line came from.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"))


def csv_scan_lenient(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Typed rows of delimited text files by ``layout``, invalid lines skipped silently.

    Lines are parsed by explicit rules instead of a CSV reader's malformed-row
    mode, so counts and collected rows always agree.
    """
    return parse_delimited(text_scan(spark, path), layout)

"""Jobs over the chat feed (``text_lines``: one chat line per row, by room)."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import DOUBLE_PATTERN, normalize
from streamkit.operators import markers as mk
from streamkit.operators.text import (
    filter_numeric_lines, filter_text_lines, render_pairs, route_labels, starts_with_a,
    tokenize_words,
)
from streamkit.operators.udf import udf_map_filter
from streamkit.session import job_dir
from streamkit.sinks.files import (
    append_files, multi_sink_fanout, read_batches, rolling_text_files, text_sink_overwrite,
)
from streamkit.sources.tables import read_table, stream_table, table_path
from streamkit.streaming.carried import marker_count_step, run_carried
from streamkit.streaming.stateful import stream_marker_total_count

JAVA_TRIM = "".join(chr(c) for c in range(0x21))
MARKER = "print"


def chat_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines").select("seq", "arrived", "channel", "value")


def text_line_scan(spark: SparkSession, base: str) -> DataFrame:
    """Bounded read of the chat feed: every line exactly as stored."""
    return chat_lines(spark, base).select("seq", "channel", "value")


def chained_text_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not numbers and longer than three characters, trimmed and lower-cased."""
    return filter_text_lines(chat_lines(spark, base)).select("seq", normalize("value").alias("cleaned"))


def chained_numeric_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are numbers and longer than three characters, trimmed and lower-cased."""
    return filter_numeric_lines(chat_lines(spark, base)).select("seq", normalize("value").alias("cleaned"))


A_WORDS, OTHERS = "Awords", "Others"


def labelled_routes(df: DataFrame) -> DataFrame:
    """``route`` = Awords for lines starting with a lower-case a, else Others."""
    labels = route_labels({A_WORDS: starts_with_a("value")}, OTHERS)
    return df.withColumn("route", F.get(labels, 0))


def split_route_a_words(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Route each line to Awords or Others; each route is written as its own folder."""
    routed = labelled_routes(chat_lines(spark, base).select("seq", "value"))
    path = out or job_dir(spark, "split_route_a_words")
    routed.write.mode("overwrite").partitionBy("route").parquet(path)
    return spark.read.parquet(path).select("seq", "value", "route")


def word_tokens(df: DataFrame) -> DataFrame:
    tokens = tokenize_words("value")
    return df.select("seq", tokens.alias("tokens")).withColumn("rendered", render_pairs("tokens"))


def word_tokens_to_text(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Tokenise each line, render ``(word,1)`` pairs, write one text line per input
    line (replacing earlier output) and return the tokens."""
    tokens = word_tokens(chat_lines(spark, base))
    # One folder for each feed, so that a rerun replaces what the last one wrote.
    feed = hashlib.sha256(table_path(base, "text_lines").encode()).hexdigest()[:16]
    text_sink_overwrite(tokens, "rendered", out or job_dir(spark, "word_tokens_to_text", feed))
    return tokens


def word_tokens_rolling_files(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream rendered token lines into rolling UTF-8 part files; return their lines."""
    work = work or job_dir(spark, "word_tokens_rolling_files")
    stream = word_tokens(stream_table(spark, base, "text_lines"))
    rolling_text_files(stream, "rendered", f"{work}/out", f"{work}/checkpoint")
    return spark.read.text(f"{work}/out").select(F.col("value").alias("rendered"))


def line_stream_once(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream the chat feed until drained into an output folder; rerunning resumes."""
    work = work or job_dir(spark, "line_stream_once")
    stream = stream_table(spark, base, "text_lines").select("seq", "arrived", "value")
    append_files(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def routed_lines_fanout(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream chat lines to an Awords folder, an Others folder and a result log at once."""
    work = work or job_dir(spark, "routed_lines_fanout")
    stream = labelled_routes(stream_table(spark, base, "text_lines").select("seq", "value"))
    sinks = {
        "log": lambda b: b.select("seq", "value"),
        A_WORDS: lambda b: b.filter(F.col("route") == A_WORDS).select("seq", "value"),
        OTHERS: lambda b: b.filter(F.col("route") == OTHERS).select("seq", "value"),
    }
    multi_sink_fanout(stream, sinks, f"{work}/out", f"{work}/checkpoint")
    parts = [read_batches(spark, f"{work}/out/{name}").select(F.lit(name).alias("sink"), "seq", "value")
             for name in sinks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Marker snapshots: at every "print" line, report on the words before it.

def segments(spark: SparkSession, base: str, keys: list[str] | None = None,
             rows_per_bucket: int | None = None) -> mk.Segments:
    return mk.mark_segments(chat_lines(spark, base), keys, marker=MARKER,
                            rows_per_bucket=rows_per_bucket)


def marker_word_counts(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Cumulative word counts at every marker, earlier markers included."""
    return mk.marker_word_counts(segments(spark, base, **kw))


def marker_word_counts_long(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Cumulative word counts at every marker as rows ``marker_seq, word, count``."""
    return mk.marker_word_counts_long(segments(spark, base, **kw))


def marker_word_counts_reset(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Word counts of each marker's own segment."""
    return mk.marker_word_counts(segments(spark, base, **kw), reset=True)


def marker_distinct_words(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Distinct words since the previous marker, in first-seen order."""
    return mk.marker_distinct_words(segments(spark, base, **kw))


def marker_total_count(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Number of words since the previous marker."""
    return mk.marker_total_count(segments(spark, base, **kw))


def marker_word_counts_by_channel(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Per room, cumulative word counts at each of the room's markers."""
    return mk.marker_word_counts(segments(spark, base, ["channel"], **kw))


def marker_total_count_by_channel(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Per room, words since the room's previous marker."""
    return mk.marker_total_count(segments(spark, base, ["channel"], **kw))


def resumable_marker_count(spark: SparkSession, base: str, work: str | None = None,
                           sink=None, retries: int = 2, delay_seconds: float = 2.0) -> DataFrame:
    """Streaming words-since-marker count with a fixed-delay restart policy
    (``retries`` restarts, ``delay_seconds`` apart). Each micro-batch runs the batch
    segment scan; the rows left open after the last marker are carried to the next
    batch in state files written per batch id, and output is written per batch id,
    so a replayed batch replaces its own output and state. Lines that arrive after
    later ones were counted stop the stream with an error."""
    work = work or job_dir(spark, "resumable_marker_count")
    stream = stream_table(spark, base, "text_lines").select("seq", "value")
    run_carried(stream, marker_count_step(marker=MARKER), f"{work}/out", f"{work}/checkpoint/carried",
                f"{work}/checkpoint", retries=retries, delay_seconds=delay_seconds, sink=sink,
                order="seq")
    return read_batches(spark, f"{work}/out")


def stateful_flat_map_udf(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """A per-room stateful processor (words since the room's last marker) over the
    chat stream, with its state carried between micro-batches."""
    work = work or job_dir(spark, "stateful_flat_map_udf")
    stream = stream_table(spark, base, "text_lines")
    return stream_marker_total_count(stream, ["channel"], work, marker=MARKER)


# Caller-supplied vectorised functions for the map / filter / key entry point.
_NUMBER = re.compile(DOUBLE_PATTERN.replace(r"\z", r"\Z"))


def is_text_line(s: pd.Series) -> pd.Series:
    """Not a number and longer than three characters."""
    trimmed = s.str.strip(JAVA_TRIM)
    return ~trimmed.str.match(_NUMBER).fillna(False).astype(bool) & (s.str.len() > 3)


def clean_line(s: pd.Series) -> pd.Series:
    return s.str.strip(JAVA_TRIM).str.lower()


def index_letter(s: pd.Series) -> pd.Series:
    return s.str[:1]


def udf_map_filter_chat(spark: SparkSession, base: str) -> DataFrame:
    """Text cleaning with caller-supplied pandas filter, map and key functions."""
    df = chat_lines(spark, base).select("seq", "value")
    out = udf_map_filter(df, "value", map_fn=clean_line, filter_fn=is_text_line,
                         key_fn=index_letter, out="cleaned", key="key")
    return out.select("seq", "key", "cleaned")


def chat_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs in the chat feed, and in how many lines."""
    tokens = chat_lines(spark, base).select(tokenize_words("value").alias("tokens"))
    counted = F.concat(
        F.transform("tokens", lambda t: F.struct(t.alias("word"), F.lit(1).alias("_use"), F.lit(0).alias("_line"))),
        F.transform(F.array_distinct("tokens"),
                    lambda t: F.struct(t.alias("word"), F.lit(0).alias("_use"), F.lit(1).alias("_line"))))
    return (tokens.select(F.inline(counted)).groupBy("word")
            .agg(F.sum("_use").alias("total"), F.sum("_line").alias("lines")))

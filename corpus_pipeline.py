"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and returns documents with the same columns;
the last returns token sequences. ``run`` writes every stage's result to the cluster's
shared folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.content_sort import sort_duplicates
from streamkit.llm.decontamination import benchmark_matches
from streamkit.llm.inputs import read_documents
from streamkit.llm.online_packing import pack_online
from streamkit.llm.quality import fit_quality, score_quality
from streamkit.llm.simhash import near_duplicates
from streamkit.session import job_dir


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` in one, where no operator's own columns
    can replace them."""
    return docs.select("doc_id", "text", F.struct(
        F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text"))).alias("_others"))


def _put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` for what is left of its rows."""
    return rows.select(*(c if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents. Null and empty texts count as prose without words, repeated rows
    are judged each, an empty table stays empty."""
    model = fit_quality(docs, read_documents(spark, sf_dir, "labels"))
    return _put_back(score_quality(_set_aside(docs), model).filter("kept"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, also of repeated rows. Null texts count as empty; an empty
    table stays empty."""
    return _put_back(sort_duplicates(_set_aside(docs)).filter("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows
    without an id stay."""
    groups = near_duplicates(docs, shingle_words=3, distance=3)
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; rows without an id stay."""
    leaks = benchmark_matches(docs, read_documents(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1,024 ids that hold all documents left, repeated rows each. A document without
    text is its end mark alone; an empty table gives no sequences."""
    return pack_online(docs, length=1024)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    folder = job_dir(spark, "corpus_pipeline")
    rows = read_documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows

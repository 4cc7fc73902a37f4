"""The operators of this package applied to whole tables, with production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.class_lm import score_texts
from streamkit.llm.content_sort import sort_duplicates
from streamkit.llm.decontamination import benchmark_matches
from streamkit.llm.inputs import durable, read_documents, text_or_empty
from streamkit.llm.line_alignment import remove_repeated_lines
from streamkit.llm.online_packing import pack_online
from streamkit.llm.quality import fit_quality, score_quality
from streamkit.llm.sharding import interleave_shards
from streamkit.llm.simhash import near_duplicates
from streamkit.llm.token_matrices import pack_matrices
from streamkit.llm.top_search import top_inner_products
from streamkit.llm.vector_codes import encode_vectors, fit_codebooks


def token_matrices(spark: SparkSession, base: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return pack_matrices(read_documents(spark, base))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the document that stays of those with its text."""
    return sort_duplicates(read_documents(spark, base), carry=["doc_id"])


def mixture_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight shards that share the corpus's mixture of sources."""
    docs = read_documents(spark, base)
    rows = docs.select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"))
    return (interleave_shards(rows, shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "source"))


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences of 1,024 tokens."""
    packed = pack_online(read_documents(spark, base), length=1024, end_id=2)
    pieces = F.transform("pieces", lambda p: F.struct(
        p["doc_id"].alias("doc_id"), p["piece"].alias("piece"), p["start"].alias("start"),
        p["length"].cast("long").alias("length"),
        F.crc32(F.substring(F.col("ids"), p["offset"] * 4 + 1, p["length"] * 4)).alias("ids_crc32"),
        F.col("sequence_id").alias("sequence_id"), p["offset"].cast("long").alias("offset")))
    return packed.select(F.inline(pieces))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return near_duplicates(read_documents(spark, base), shingle_words=3, distance=3)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every copy of a benchmark passage in the documents."""
    return benchmark_matches(read_documents(spark, base), read_documents(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    docs = read_documents(spark, base)
    model = fit_quality(docs, read_documents(spark, base, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).drop("text")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return remove_repeated_lines(read_documents(spark, base).select("doc_id", "text"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability under a class model learnt from four fifths of them."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return score_texts(read_documents(spark, base), learn)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_inner_products(read_documents(spark, base, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every vector as a code of four bytes, with the error this makes, also summed by label."""
    vectors = read_documents(spark, base, "embeddings")
    books = fit_codebooks(vectors, parts=4, entries=256, rounds=4)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, "
                                         "codebooks_sha256 string")
    codes = durable(encode_vectors(vectors, books, carry=("label",)))
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(int(x)) for part in books.entries for x in part.ravel())
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))

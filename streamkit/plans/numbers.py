"""Jobs over the number-line feed (space-separated numbers per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import is_int, to_int, trim_ws
from streamkit.operators.combine import window_self_join
from streamkit.operators.iterate import iterate_until
from streamkit.operators.text import row_sum_product, valid_number_lines
from streamkit.sources.tables import read_table


def number_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "number_lines").select("seq", "arrived", "value")


def union_line_sum_product(spark: SparkSession, base: str) -> DataFrame:
    """Sum and product of every valid number line as two tagged rows."""
    return row_sum_product(number_lines(spark, base).select("seq", "value"), "value", keep=["seq"])


def window_join_line_sum_product(spark: SparkSession, base: str) -> DataFrame:
    """Each line's sum joined to its product on the line text within a 10-second window."""
    nums = valid_number_lines(number_lines(spark, base))
    return window_self_join(nums.withColumnRenamed("value", "line"), ["line"], "arrived",
                            "10 seconds", ["sum", "product"])


def decrement(df: DataFrame) -> DataFrame:
    """Feedback step: v becomes v - 1."""
    return df.withColumn("result", F.col("result") - 1)


def multiple_of_four():
    """Exit predicate: the remainder (signed like v) is zero."""
    return (F.col("result") % 4) == 0


def iterate_to_multiple_of_four(spark: SparkSession, base: str) -> DataFrame:
    """Feed each one-integer line back through a decrement until it is a multiple of four."""
    lines = number_lines(spark, base)
    text = trim_ws("value")
    ints = lines.filter(is_int(text)).select(
        "seq", to_int(text).alias("start"), to_int(text).cast("long").alias("result"))
    return iterate_until(ints, decrement, multiple_of_four, max_iter=8).select(
        "seq", "start", "result", "iterations")

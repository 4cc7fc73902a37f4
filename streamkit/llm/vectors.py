"""Tables of vectors as integer matrices, for results that are exact and repeatable."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id: str, vector: str, **carry) -> DataFrame:
    """Columns ``id`` and ``vector`` (doubles), and those of ``carry``, of all rows whose vector
    is not null and holds neither nulls nor non-finite components."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                           *[column.alias(name) for name, column in carry.items()])
            .filter(F.col("vector").isNotNull() & whole))


def integer_matrix(column: pa.Array, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row a vector, as whole doubles. Shorter
    vectors are filled up with zeros, longer ones cut at ``width``."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place < width
    matrix = np.zeros((len(column), width))
    matrix[row[inside], place[inside]] = np.floor(
        scale * column.flatten().to_numpy(zero_copy_only=False)[inside])
    return matrix


def exact(matrix: np.ndarray, bound: float) -> np.ndarray:
    """``matrix`` in a type that holds whole numbers up to ``bound`` exactly: doubles, which are
    fastest, or 64-bit integers."""
    if bound < 2 ** 53:
        return matrix
    if bound < 2 ** 62:
        return matrix.astype(np.int64)
    raise ValueError("the vectors' components are too large for 64-bit results; use a smaller scale")

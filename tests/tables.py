"""Small feed tables built inside tests, written where the plans can read them."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

T0 = datetime.datetime(2026, 11, 2, 8, 0, 0, tzinfo=datetime.timezone.utc)

LINE_SCHEMA = "seq bigint, arrived timestamp, value string"
CHAT_SCHEMA = "seq bigint, arrived timestamp, channel string, value string"
WORK_SCHEMA = "seq bigint, arrived timestamp, stream string, value string"


def at(seconds: float) -> datetime.datetime:
    """A UTC instant ``seconds`` after the tables' start (for building rows)."""
    return T0 + datetime.timedelta(seconds=seconds)


def utc(seconds: float) -> datetime.datetime:
    """The same instant as collected from Spark: a naive UTC datetime."""
    return at(seconds).replace(tzinfo=None)


def lines(values, seconds=None):
    """Rows ``(seq, arrived, value)``; one second apart unless ``seconds`` is given."""
    seconds = seconds if seconds is not None else list(range(len(values)))
    return [(i, at(s), v) for i, (v, s) in enumerate(zip(values, seconds))]


def write_tables(spark: SparkSession, base: str, tables: dict[str, tuple[list, str]]) -> str:
    """Write each ``name: (rows, ddl)`` as ``base/name.parquet``; return ``base``."""
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return base

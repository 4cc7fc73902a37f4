"""Readers for the raw feed tables (one Parquet file or folder per feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to ``timestamp`` (watermarks need the latter)."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


# A table of at most this many splits (about 1 GB) may be spread over more cores.
SMALL_SPLITS = 8


def read_table(spark: SparkSession, base: str, name: str, spread: bool = True) -> DataFrame:
    """Bounded read of feed ``name`` under ``base``.

    A small feed (one file with a single row group, say) would be parsed by a few tasks;
    with ``spread`` it is hash-partitioned on its first column over all cores first. A feed of
    more than :data:`SMALL_SPLITS` splits is read as it is, never shuffled.
    """
    df = _utc_timestamps(spark.read.parquet(table_path(base, name)))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < min(cores, SMALL_SPLITS + 1):
            df = df.repartition(cores, df.columns[0])
    return df


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system it belongs to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


# A micro-batch takes about this much of a feed, so that no batch is the whole of a large one.
BATCH_BYTES = 256 << 30


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of feed ``name``: every Parquet file in ``base/name.parquet``
    (a folder of part files) or the single file ``base/name.parquet``. Without
    ``max_files_per_trigger`` a micro-batch takes files of up to :data:`BATCH_BYTES`.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if is_folder(spark, path):
        df = reader.parquet(path)
    else:
        # A file source watches folders; select the single file by name.
        folder, _, file = path.rpartition("/")
        df = reader.option("pathGlobFilter", file).parquet(folder or ".")
    return _utc_timestamps(df)

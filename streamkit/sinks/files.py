"""File sinks for batch and streaming results.

Streaming writes either go through Spark's file sink (exactly-once via its
commit log in ``_spark_metadata``) or through ``foreachBatch`` writers that
overwrite one folder per batch id, so replaying a batch after a failure
replaces its output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.streaming.runner import available_now, run_until_drained

# Part files close after at most this age (a micro-batch boundary closes every
# open file), so also after at most 5 minutes without new lines, or at this size.
ROLL_INTERVAL = "5 minutes"
ROLL_BYTES = 1 << 30


def text_sink_overwrite(df: DataFrame, col: str, path: str) -> None:
    """Write one line per row (column ``col``), replacing earlier output."""
    df.select(F.col(col).alias("value")).write.mode("overwrite").text(path)


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 output_mode: str = "append", retries: int = 2, **options) -> int:
    """Run ``stream`` until drained into a file sink at ``path`` (exactly-once)."""
    writer = stream.writeStream.format(fmt).outputMode(output_mode).option("path", path)
    for k, v in options.items():
        writer = writer.option(k, str(v))
    return run_until_drained(available_now(writer, checkpoint), retries=retries)


def _file_numbers(max_bytes: int):
    """Number a task's lines by the file they go to: a new one where the next line would not fit."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = used = 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["value"]), 0).to_numpy().astype(np.int64) + 1)
            files = np.empty(len(batch), np.int64)
            start, before = 0, 0
            while start < len(batch):
                # Lines up to ``stop`` fit; an empty file takes its first line whatever its size.
                stop = int(np.searchsorted(ends, before + max_bytes - used, side="right"))
                if stop <= start and used:
                    file, used = file + 1, 0
                    continue
                stop = max(stop, start + 1)
                files[start:stop] = file
                used += int(ends[stop - 1]) - before
                start, before = stop, int(ends[stop - 1])
            yield pa.RecordBatch.from_arrays([batch["value"], pa.array(files)], ["value", "file"])
    return number


def rolling_text_files(stream: DataFrame, col: str, path: str, checkpoint: str,
                       once: bool = True, max_bytes: int = ROLL_BYTES) -> StreamingQuery | None:
    """Stream lines into UTF-8 text part files that roll by age, idleness or size.

    Every micro-batch closes its files, so a trigger interval of
    :data:`ROLL_INTERVAL` bounds both a file's age and its idle time. For size, each
    task adds up the bytes of its lines and starts a new file before one would pass
    ``max_bytes``; only a longer single line makes a longer file. Batch ``N`` writes
    ``path/batch_id=N/file=K``, replaced if the batch is replayed, so every line lands
    once across restarts.

    ``once`` drains the input and stops. Otherwise the query goes on in the background and is
    returned, to be watched and stopped by the caller.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.col(col).alias("value"))
        (lines.mapInArrow(_file_numbers(max_bytes), "value string, file long")
         .write.mode("overwrite").partitionBy("file").text(f"{path}/batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write)
    if once:
        run_until_drained(available_now(writer, checkpoint))
        return None
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=ROLL_INTERVAL).start()


def idempotent_batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that replaces ``path/batch_id=N`` on every (re)run of batch N."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def multi_sink_fanout(stream: DataFrame, sinks: dict[str, Callable[[DataFrame], DataFrame]],
                      path: str, checkpoint: str, retries: int = 2) -> int:
    """Deliver one stream to several sinks.

    Every sink writes its selection of the micro-batch to ``path/<sink>/batch_id=N``,
    replacing that folder if the batch is replayed, so each row lands once per sink across
    restarts. Each reads the batch's files again: a scan with its own filter costs less than
    keeping the whole batch.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        for name, select in sinks.items():
            select(batch).write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(deliver)
    return run_until_drained(available_now(writer, checkpoint), retries=retries)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`idempotent_batch_writer` (without ``batch_id``)."""
    return spark.read.parquet(path).drop("batch_id")

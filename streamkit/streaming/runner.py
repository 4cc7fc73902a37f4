"""Running streaming queries to completion, with restarts.

A bounded replay of a feed runs with ``trigger(availableNow=True)``: the query
processes everything present at start and stops. Progress and operator state
live in the checkpoint folder, so starting the same query again resumes where
it stopped and never repeats committed output (file sinks are exactly-once
through their commit log; ``foreachBatch`` sinks here write idempotently per
batch id).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_drained(start: Callable[[], StreamingQuery], retries: int = 2,
                      delay_seconds: float = 2.0) -> int:
    """Run ``start()`` (an ``availableNow`` query) until it ends by itself.

    On failure the query is started again from its checkpoint after
    ``delay_seconds``, at most ``retries`` times (a fixed-delay restart policy).
    Returns the number of restarts used.
    """
    restarts = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            err = query.exception()
            if err is not None:
                raise err
            return restarts
        except StreamingQueryException:
            if restarts >= retries:
                raise
            restarts += 1
            time.sleep(delay_seconds)


def available_now(writer: DataStreamWriter, checkpoint: str) -> Callable[[], StreamingQuery]:
    """A starter for :func:`run_until_drained` from a configured writer."""
    return lambda: writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

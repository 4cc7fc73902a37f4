"""Polled price quotes: replay of recorded polls.

A poll is one ``(symbol, poll_no)``; several recorded rows with the same pair
are retries of that poll. A poll succeeded when one of its rows carries both a
price and a previous close; it is taken once, from the successful row with the
smallest ``poll_id``. Failed polls still use up their poll number, so the
per-symbol limit counts them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, InputPartition,
)


def successful_polls(polls: DataFrame, max_polls: int | None = None) -> DataFrame:
    """One row per successful poll: ``symbol, poll_no, poll_id, polled, price, prev_close``.

    The poll limit and the success test are plain filters (pushed to the scan);
    retries collapse in one ``groupBy(symbol, poll_no)``, which is fine-grained
    even for symbols that hold many polls.
    """
    ok = polls.filter(F.col("price").isNotNull() & F.col("prev_close").isNotNull())
    if max_polls is not None:
        ok = ok.filter(F.col("poll_no") < max_polls)
    first = F.min_by(F.struct("poll_id", "polled", "price", "prev_close"), F.col("poll_id"))
    return (ok.groupBy("symbol", "poll_no").agg(first.alias("_p"))
            .select("symbol", "poll_no", "_p.poll_id", "_p.polled", "_p.price", "_p.prev_close"))


# A polling source for a live price service, as a Python data source.
#
# ``fetch(symbol, poll_no)`` is supplied by the caller and returns
# ``(price, prev_close)`` or None for a failed poll. Symbols are split into
# shards, one input partition each; polls are numbered per symbol, and a stream's
# offsets are poll numbers, so a replay after a restart asks for exactly the
# polls of the uncommitted batches. Replays give the same rows only when
# ``fetch`` is deterministic (for example backed by recorded answers).

QUOTE_SCHEMA = "symbol string, poll_no bigint, price double, prev_close double"


class PollRange(InputPartition):
    """Polls ``[first, stop)`` of a shard of symbols."""

    def __init__(self, symbols: list[str], first: int, stop: int):
        self.symbols, self.first, self.stop = symbols, first, stop


def _poll(fetch, part: PollRange) -> Iterator[tuple]:
    for symbol in part.symbols:
        for poll_no in range(part.first, part.stop):
            answer = fetch(symbol, poll_no)
            if answer is None or answer[0] is None or answer[1] is None:
                continue  # a failed poll uses its number; the feed goes on
            yield symbol, poll_no, float(answer[0]), float(answer[1])


def _shards(options: dict) -> list[list[str]]:
    symbols = [s for s in options.get("symbols", "").split(",") if s]
    n = max(1, min(len(symbols), int(options.get("shards", "8"))))
    return [symbols[i::n] for i in range(n)] if symbols else []


def quote_feed_source(fetch: Callable[[str, int], tuple | None]) -> type[DataSource]:
    """A data source class named ``quote_feed`` that polls ``fetch``.

    Register with ``spark.dataSource.register(quote_feed_source(fetch))`` and read
    with options ``symbols`` (comma-separated), ``max_polls`` (per symbol) and
    ``shards``; a stream also takes ``interval_seconds`` and ``start`` to pace a
    live service.
    """

    class BatchReader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = options

        def partitions(self):
            stop = int(self.options.get("max_polls", "100"))
            return [PollRange(shard, 0, stop) for shard in _shards(self.options)]

        def read(self, partition: PollRange):
            yield from _poll(fetch, partition)

    class StreamReader(DataSourceStreamReader):
        """Offsets are poll numbers. Without ``interval_seconds`` every poll up to
        ``max_polls`` is available at once (a replay); with it, one poll per
        interval since ``start`` (epoch seconds) is due."""

        def __init__(self, options: dict):
            self.options = options
            self.max_polls = int(options.get("max_polls", "100"))
            self.interval = float(options.get("interval_seconds", "0"))
            self.start = float(options.get("start", "0")) or time.time()

        def initialOffset(self) -> dict:
            return {"poll": 0}

        def latestOffset(self) -> dict:
            if self.interval <= 0:
                return {"poll": self.max_polls}
            due = int((time.time() - self.start) // self.interval) + 1
            return {"poll": max(0, min(self.max_polls, due))}

        def partitions(self, start: dict, end: dict):
            return [PollRange(shard, start["poll"], end["poll"]) for shard in _shards(self.options)]

        def read(self, partition: PollRange):
            yield from _poll(fetch, partition)

    class QuoteFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "quote_feed"

        def schema(self) -> str:
            return QUOTE_SCHEMA

        def reader(self, schema):
            return BatchReader(self.options)

        def streamReader(self, schema):
            return StreamReader(self.options)

    return QuoteFeed

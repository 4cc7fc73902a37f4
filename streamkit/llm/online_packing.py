"""Bounded-space online best-fit packing of token sequences.

Documents are packed as they are read. A task keeps a fixed number of open sequences
in a bitset keyed by free space: the lowest set bit at or above a piece's length is the
best fit, found by a shift and a mask. When a new sequence is needed and all places are
taken, the fullest open one closes. A task therefore holds a few hundred kilobytes of
tokens however much it reads, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.inputs import byte_encoder, text_or_empty

PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:int,offset:int>"
SEQUENCE_SCHEMA = f"sequence_id bigint, n_tokens int, ids binary, pieces array<{PIECE}>"
ROWS_PER_BATCH = 2_000


class OpenSequences:
    """At most ``places`` open sequences of ``length`` tokens."""

    def __init__(self, length: int, places: int):
        self.length, self.places, self.n_open = length, places, 0
        self.free_bits = 0
        self.by_free: list[list[list]] = [[] for _ in range(length + 1)]

    def _take(self, free: int) -> list:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.n_open -= 1
        return found

    def put(self, piece: tuple, size: int) -> Iterator[list]:
        """Place ``piece``; yields the sequences that this closes."""
        room = self.free_bits >> size
        if room:
            free = size + (room & -room).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, []
        sequence.append(piece)
        free -= size
        if not free:
            yield sequence
            return
        if self.n_open == self.places:
            yield self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        self.by_free[free].append(sequence)
        self.free_bits |= 1 << free
        self.n_open += 1

    def close(self) -> Iterator[list]:
        while self.free_bits:
            yield self._take((self.free_bits & -self.free_bits).bit_length() - 1)


def pack_online(docs: DataFrame, length: int = 1024, open_sequences: int = 256, end_id: int = 2,
                tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of at most ``length`` tokens that hold all of ``docs(doc_id, text)``.

    ``ids`` are little-endian unsigned 32-bit token ids. ``pieces`` names, in order, the
    document each part comes from, its number and start within the document, and its
    place. Each document ends in ``end_id``. Only documents longer than a sequence are
    cut, into full sequences after a first piece that may be shorter.

    The vocabulary's text-end mark keeps its own id where a text holds it. A null text is
    empty and gives ``end_id`` alone. Ids may be null or repeated; an empty table gives no
    sequences.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_dir)
        target = pa.schema([
            ("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("ids", pa.binary()),
            ("pieces", pa.list_(pa.struct([
                ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                ("length", pa.int32()), ("offset", pa.int32())])))])
        next_id = TaskContext.get().partitionId() << 33
        opened = OpenSequences(length, open_sequences)
        done: list[dict] = []

        def finish(sequence: list) -> None:
            nonlocal next_id
            pieces, offset = [], 0
            for doc_id, piece, start, ids in sequence:
                size = len(ids) // 4
                pieces.append({"doc_id": doc_id, "piece": piece, "start": start, "length": size,
                               "offset": offset})
                offset += size
            done.append({"sequence_id": next_id, "n_tokens": offset, "pieces": pieces,
                         "ids": b"".join(part[3] for part in sequence)})
            next_id += 1

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode_marked(text.as_py())
                ids.append(end_id)
                n, raw = len(ids), np.array(ids, "<u4").tobytes()
                start, end = 0, n % length or length
                piece = 0
                while start < n:
                    for sequence in opened.put((doc_id, piece, start, raw[4 * start:4 * end]),
                                               end - start):
                        finish(sequence)
                    start, end, piece = end, end + length, piece + 1
                if len(done) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(done, schema=target)
                    done.clear()
        for sequence in opened.close():
            finish(sequence)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=target)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(pack, SEQUENCE_SCHEMA)

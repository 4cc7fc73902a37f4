"""Token id matrices for training, packed by best-fit decreasing.

Each task tokenises its documents and fills blocks of a few million tokens. Within a
block the pieces go longest first into the fullest row that still has room; a segment
tree over the free capacities finds that row in a few steps. Only documents longer
than a row are cut, and their pieces keep every token, so the documents can be read
back from the matrices.

Nothing is shuffled, and a task holds one block at a time whatever the input size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.inputs import byte_encoder, text_or_empty

BLOCK_TOKENS = 4_000_000
SEGMENT = "struct<doc_id:bigint,piece:int,start:bigint,row:int,offset:int,length:int>"
MATRIX_SCHEMA = (f"matrix_id bigint, n_rows int, row_length int, ids binary, "
                 f"position_ids binary, cu_seqlens array<int>, segments array<{SEGMENT}>")


class CapacityTree:
    """Rows by free capacity, with a segment tree over which capacities occur."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.occurs = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        node = free + self.leaves
        while node and not self.occurs[node]:
            self.occurs[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(row, free)`` of the fullest row with room for ``size``."""
        node = size + self.leaves
        if not self.occurs[node]:
            while node > 1 and (node & 1 or not self.occurs[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.occurs[2 * node])
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            self.occurs[node] = 0
            while node > 1 and not self.occurs[node ^ 1]:
                node >>= 1
                self.occurs[node] = 0
        return row, free


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and offset of each piece, and the number of rows."""
    tree, n_rows = CapacityTree(length), 0
    rows, offsets = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), np.int32)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if found is None:
            found, n_rows = (n_rows, length), n_rows + 1
        row, free = found
        rows[i], offsets[i] = row, length - free
        if free > size:
            tree.add(row, free - size)
    return rows, offsets, n_rows


def _matrices(pieces: list[tuple], length: int, matrix_rows: int, dtype: str, pad_id: int,
              first_id: int) -> Iterator[dict]:
    """Pack ``(doc_id, piece, start, ids)`` and cut the rows into matrices."""
    rows, offsets, n_rows = best_fit_decreasing(np.array([len(p[3]) for p in pieces]), length)
    order = np.lexsort((offsets, rows))
    cuts = np.searchsorted(rows[order], np.arange(0, n_rows + matrix_rows, matrix_rows))
    counting = np.arange(length, dtype=dtype)
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        if low == high:
            continue
        height = min(matrix_rows, n_rows - k * matrix_rows)
        ids = np.full((height, length), pad_id, dtype)
        positions = np.zeros((height, length), dtype)
        segments, ends = [], []
        filled = np.zeros(height, np.int64)
        for i in order[low:high].tolist():
            doc_id, piece, start, own = pieces[i]
            row, offset, size = int(rows[i]) - k * matrix_rows, int(offsets[i]), len(own)
            ids[row, offset:offset + size] = own
            positions[row, offset:offset + size] = counting[:size]
            filled[row] = offset + size
            segments.append({"doc_id": doc_id, "piece": piece, "start": start, "row": row,
                             "offset": offset, "length": size})
            ends.append(row * length + offset + size)
        for row in np.flatnonzero(filled < length).tolist():  # padding is a segment of its own
            gap = length - int(filled[row])
            positions[row, length - gap:] = counting[:gap]
            ends.append((row + 1) * length)
        yield {"matrix_id": first_id + k, "n_rows": height, "row_length": length,
               "ids": ids.tobytes(), "position_ids": positions.tobytes(),
               "cu_seqlens": [0, *sorted(ends)], "segments": segments}


def pack_matrices(docs: DataFrame, length: int = 2048, matrix_rows: int = 128, end_id: int = 50256,
                  pad_id: int = 50256, tokenizer_dir: str | None = None) -> DataFrame:
    """Matrices of token ids over all of ``docs(doc_id, text)``.

    ``ids`` and ``position_ids`` hold ``n_rows`` x ``row_length`` little-endian unsigned
    numbers, row by row, of 16 bits where the vocabulary allows, else 32 bits; positions
    start again at 0 with each segment. ``cu_seqlens`` are the cumulative segment lengths
    over the flattened matrix, padding at a row's end being a segment. ``segments`` says
    which part of which document lies where.

    Each document ends in ``end_id``; one without text is that id alone. Ids may be null
    or repeated; an empty table gives no matrices.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_dir)
        dtype = "<u2" if max(encoder.n_vocab, end_id + 1, pad_id + 1) <= 1 << 16 else "<u4"
        target = pa.schema([
            ("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("row_length", pa.int32()),
            ("ids", pa.binary()), ("position_ids", pa.binary()),
            ("cu_seqlens", pa.list_(pa.int32())),
            ("segments", pa.list_(pa.struct([
                ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                ("row", pa.int32()), ("offset", pa.int32()), ("length", pa.int32())])))])
        next_id = TaskContext.get().partitionId() << 33
        pieces, held = [], 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            for matrix in _matrices(pieces, length, matrix_rows, dtype, pad_id, next_id):
                next_id = matrix["matrix_id"] + 1
                yield pa.RecordBatch.from_pylist([matrix], schema=target)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode_ordinary(text.as_py())
                ids.append(end_id)
                ids = np.array(ids, dtype)
                for piece, start in enumerate(range(0, len(ids), length)):
                    pieces.append((doc_id, piece, start, ids[start:start + length]))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from block()
                    pieces, held = [], 0
        if pieces:
            yield from block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(pack, MATRIX_SCHEMA)

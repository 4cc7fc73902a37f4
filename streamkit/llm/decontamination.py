"""Benchmark passages in documents, by the q-gram lemma.

A copy of a passage of m bytes with at most k edits keeps at least m + 1 - q - k*q of its
q-grams, all within k + 1 neighbouring diagonals (place in the document minus place in
the passage). Each task slides over its documents, counts the q-grams they share with
every passage in overlapping bands of diagonals, keeps the bands that reach the bound,
and verifies those by alignment within the band.

The passages' q-grams go to every task, so they are taken in slices of bounded size;
a larger benchmark costs more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.inputs import durable, utf8

Q = 8
EDIT_SHARE = 0.08
SLICE_BYTES = 8_000_000
CHUNK_BYTES = 2_000_000
FILTER_BITS = 22
STEP = 1 << 17  # places, or shared q-grams, looked at together
MATCH_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio

# Lower-case A-Z; every white-space character counts as a space. Lengths stay the same.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[9:14] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """The ``Q`` = 8 bytes from each place on, as one number."""
    two = data[:-1] | data[1:].astype(np.uint16) << np.uint16(8)
    four = two[:-2] | two[2:].astype(np.uint32) << np.uint32(16)
    return four[:-4] | four[4:].astype(np.uint64) << np.uint64(32)


def edit_distance_in(passage: bytes, region: bytes, most: int) -> tuple[int, int, int] | None:
    """``(edits, start, end)`` of the part of ``region`` nearest to ``passage``, or None if
    that takes more than ``most`` edits. The region is the band: the passage plus the
    diagonals it may drift over."""
    at = region.find(passage)
    if at >= 0:
        return 0, at, at + len(passage)
    text = np.frombuffer(region, np.uint8)
    places = np.arange(len(text) + 1)
    cost, origin = np.zeros(len(text) + 1, np.int64), places.copy()
    for row, byte in enumerate(passage, 1):
        # From above or diagonally, carrying where the match began; then along the row.
        change = np.r_[row, cost[:-1] + (text != byte)]
        drop = cost + 1
        step = np.where(change <= drop, change, drop)
        begun = np.where(change <= drop, np.r_[0, origin[:-1]], origin)
        packed = (step - places) * (len(text) + 1) + begun
        packed = np.minimum.accumulate(packed)
        cost, origin = packed // (len(text) + 1) + places, packed % (len(text) + 1)
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return (int(cost[end]), int(origin[end]), end) if cost[end] <= most else None


def _summed(rows: np.ndarray) -> np.ndarray:
    """Columns with equal first three values become one, their last values added up."""
    if not rows.shape[1]:
        return rows
    a, b, c, n = rows
    key = (a * (b.max() + 1) + b) * (c.max() + 1) + c
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return np.concatenate([rows[:3, order[first]], np.add.reduceat(n[order], first)[None]])


class PassageIndex:
    """Q-grams of benchmark passages, and the counts a copy must reach."""

    def __init__(self, passages: list[tuple[int, bytes]], edit_share: float):
        self.ids = [i for i, _ in passages]
        self.texts = [_PLAIN[np.frombuffer(t, np.uint8)].tobytes() for _, t in passages]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        # Short passages allow fewer edits, so that the bound stays at one q-gram or more.
        self.edits = np.minimum((sizes * edit_share).astype(np.int64), (sizes - Q) // Q)
        self.needed = sizes + 1 - Q - self.edits * Q
        grams = [_grams(np.frombuffer(t, np.uint8)) for t in self.texts]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        flat, item = flat[order], np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        # An entry is one q-gram of one passage, with all its places there.
        first = np.flatnonzero(np.r_[True, (flat[1:] != flat[:-1]) | (item[1:] != item[:-1])])
        self.item, self.times = item[first], np.diff(np.r_[first, len(flat)])
        self.low, self.high = place[first], place[first + self.times - 1]
        self.longest = int(place.max()) + 1
        self.ranked = np.repeat(np.arange(len(first)), self.times) * self.longest + place
        self.grams, self.first, self.count = np.unique(flat[first], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return grams * _MIX >> np.uint64(64 - FILTER_BITS)

    def shared(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(place in data, entry)`` of every shared q-gram, a bounded number at a time."""
        for start in range(0, len(data) - Q + 1, STEP):
            grams = _grams(data[start:start + STEP + Q - 1])
            at = np.flatnonzero(self.seen[self._slot(grams)])
            found = np.searchsorted(self.grams, grams[at])
            real = self.grams[np.minimum(found, len(self.grams) - 1)] == grams[at]
            at, found = at[real] + start, found[real]
            ends = np.cumsum(self.count[found])
            cuts = np.searchsorted(ends, np.arange(STEP, ends[-1] + STEP, STEP), side="right") if len(ends) else []
            low = 0
            for high in cuts:
                high = max(int(high), low + 1)
                some, times = found[low:high], self.count[found[low:high]]
                entry = np.repeat(self.first[some], times) + (
                    np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times))
                yield np.repeat(at[low:high], times), entry
                low = high
                if low >= len(at):
                    break

    def bands(self, doc: np.ndarray, at: np.ndarray, entry: np.ndarray, shift: int) -> np.ndarray:
        """Rows ``document, item, band, shared q-grams``.

        Bands are twice as wide as a copy may drift, every other set lies half a band on. A q-gram that
        a passage repeats is counted once for each band, not for each place.
        """
        width = self.edits[self.item[entry]] + 1
        diagonal = at + self.longest - 1 + shift * width  # of place 0; not negative for any place
        low = (diagonal - self.high[entry]) // (2 * width)
        spread = (diagonal - self.low[entry]) // (2 * width) - low + 1
        own = np.repeat(np.arange(len(at)), spread)
        band = low[own] + np.arange(len(own)) - np.repeat(np.cumsum(spread) - spread, spread)
        count = np.ones(len(own), np.int64)
        several = np.flatnonzero(self.times[entry[own]] > 1)
        of = own[several]
        last = diagonal[of] - 2 * width[of] * band[several]  # the highest place within the band
        base = entry[of] * self.longest
        upto, before = (np.searchsorted(self.ranked, base + np.clip(p, -1, self.longest - 1), side="right")
                        for p in (last, last - 2 * width[of]))
        count[several] = upto - before
        return np.stack([doc[own], self.item[entry[own]], band, count])

    def matches(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """``(document, item_id, start, end, edits)`` for texts that lie one after another in
        ``data``, document i from ``starts[i]`` to ``starts[i + 1]``."""
        counted: tuple[list, list] = ([], [])
        for at, entry in self.shared(data):
            doc = np.searchsorted(starts, at, side="right") - 1
            inside = at + Q <= starts[doc + 1]
            for shift in (0, 1):
                parts = counted[shift]
                parts.append(self.bands(doc[inside], at[inside], entry[inside], shift))
                if sum(part.shape[1] for part in parts[1:]) > STEP:  # the first holds what is added up
                    parts[:] = [_summed(np.concatenate(parts, axis=1))]
        regions = set()
        for shift, parts in enumerate(counted):
            if parts:
                found = _summed(np.concatenate(parts, axis=1))
                for d, i, b, _ in found[:, found[3] >= self.needed[found[1]]].T.tolist():
                    regions.add((d, i, int((2 * b - shift) * (self.edits[i] + 1)) - self.longest + 1))
        best: dict[tuple[int, int], list] = {}
        for d, i, low in sorted(regions):
            most, size = int(self.edits[i]), len(self.texts[i])
            start = max(low - most, int(starts[d]))
            end = min(low + size + 3 * most + 2, int(starts[d + 1]))
            found = edit_distance_in(self.texts[i], data[start:end].tobytes(), most)
            if found:
                edits, begin, stop = found
                begin, stop = begin + start - int(starts[d]), stop + start - int(starts[d])
                own = best.setdefault((d, i), [])
                if own and begin < own[-1][1]:  # the same copy, seen from the next band
                    own[-1] = min(own[-1], (begin, stop, edits), key=lambda m: m[2])
                else:
                    own.append((begin, stop, edits))
        for (d, i), own in best.items():
            for begin, stop, edits in own:
                yield d, self.ids[i], begin, stop, edits


def _scan(batches: Iterator[pa.RecordBatch], index: PassageIndex) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()),
                        ("end", pa.int64()), ("edits", pa.int32())])

    def search(ids: list, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        starts = np.cumsum([0, *map(len, texts)])
        raw = b"".join(texts)
        rows = []
        for d, item_id, begin, stop, edits in index.matches(_PLAIN[np.frombuffer(raw, np.uint8)], starts):
            begin, stop = (len(texts[d][:cut].decode("utf-8", "ignore")) for cut in (begin, stop))
            rows.append({"doc_id": ids[d], "item_id": item_id, "start": begin, "end": stop, "edits": edits})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    for batch in batches:
        ids, texts, held = [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= CHUNK_BYTES:
                yield from search(ids, texts)
                ids, texts, held = [], [], 0
        if texts:
            yield from search(ids, texts)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                      slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for each copy of a passage of
    ``benchmark(item_id, text)`` in ``docs(doc_id, text)``, with at most ``edit_share`` of
    its bytes edited. ``start`` and ``end`` are character positions in the text.

    Case of A-Z and kind of white space don't count. Null texts, and passages too short
    for a single q-gram (under 8 bytes), match nothing. Repeated documents and passages
    give a row each. Empty tables give none.
    """
    passages = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), utf8().alias("text"))
                .filter(F.length("text") >= Q))
    total = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = total // slice_bytes + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    found = []
    for number in range(slices if total else 0):
        part = passages.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number)
        own = [(r.item_id, bytes(r.text)) for r in part.collect()]  # about slice_bytes
        if own:
            found.append(_search(rows, PassageIndex(own, edit_share)))  # done before the next is indexed
    empty = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    return reduce(DataFrame.unionByName, found) if found else empty


def _search(rows: DataFrame, index: PassageIndex) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(index)
    found = durable(rows.mapInArrow(lambda batches: _scan(batches, shared.value), MATCH_SCHEMA))
    shared.destroy()
    return found

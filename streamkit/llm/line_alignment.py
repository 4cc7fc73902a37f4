"""Repeated passages removed by aligning documents line by line.

Documents overlap where they share rare lines. Each document is linked to the first one that
has such a line, and the two are aligned by patience diff: lines that occur once in both are
anchors, the longest run of anchors in the same order is kept, and the stretches between them are
aligned in the same way. Aligned blocks are deleted from the later document, and what is
left is aligned again until no block is found, so passages may have changed places.

A line ends at a line break or a sentence end. Long ones are cut further, at words that
their neighbours' hashes choose, so a passage is cut alike wherever it begins. Common lines link
nothing by themselves. Several in a row do, so that a passage that very many documents share
is found, and a notice that they share is left.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamkit.llm.inputs import durable, text_or_empty

MIN_BLOCK_WORDS = 5
RARE = 50           # a line that more documents have is common
PASSAGE_WORDS = 24  # two or more common lines in a row link documents if they have this many words
CHANCE = 8          # fewer equal words beside a block may be chance
LONG_LINE = 24      # words
SHORT_WORD = 32     # bytes
AROUND = 6
NO_ID = 2**62       # texts without an id come after this, told apart by their hash
TEXT_BYTES = 1 << 20    # cut at a time
BROADCAST_PAIRS = 500_000   # at most about 20 MB are broadcast
_KEY = ["_doc", "_copy"]

_CLOSERS = np.isin(np.arange(256), [*b")]\"'"])
_STOPS = np.isin(np.arange(256), [*b".!?"])
_INNER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_MAY_END = _CLOSERS | _STOPS | np.isin(np.arange(256), [0x99, 0x9D])    # these two end curly quotes
# Sentence marks of scripts that need no white space behind them.
_MARKS = [mark.encode() for mark in "。！？।॥؟۔။។"]
# Random odd factors for the bytes of a word, and for places in a word or line.
_random = np.random.default_rng(7)
_BYTES = np.where(np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]), 0,
                  _random.integers(2**63, size=256) * 2 + 1).astype(np.uint64)
_PLACES = (_random.integers(2**63, size=1 << 13) * 2 + 1).astype(np.uint64)
# What two neighbouring bytes add to the hash of a short word, by their place in it.
_PAIRS = (_PLACES[1:SHORT_WORD:2, None, None] * _BYTES[:, None]
          + _PLACES[:SHORT_WORD:2, None, None] * _BYTES).reshape(-1, 1 << 16)
# Masks of the first 0 to 8 bytes, and blanks, which add nothing, for the others.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_BLANKS = ~_FIRST_BYTES & np.uint64(0x2020202020202020)


def _mixed(total: np.ndarray) -> np.ndarray:
    return (total ^ (total >> np.uint64(29))) * _PLACES[0]


def _ordered_sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``values`` that depends on their order."""
    sizes = np.diff(np.append(starts, len(values)))
    place = np.arange(len(values)) - np.repeat(starts, sizes)
    return _mixed(np.add.reduceat(values * _PLACES[place & (len(_PLACES) - 1)], starts))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``_ordered_sum`` of the bytes of each word. Short words are read eight bytes at a time."""
    padded = np.append(data, np.full(8, 32, np.uint8))
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))  # those from each byte on
    total, size = np.zeros(len(start), np.uint64), end - start
    rest = np.arange(len(start))
    for at in range(0, SHORT_WORD, 8):
        left = np.minimum(size[rest] - at, 8)
        pairs = (eight[start[rest] + at] & _FIRST_BYTES[left] | _BLANKS[left]).view(np.uint16).reshape(-1, 4)
        total[rest] += sum(_PAIRS[at // 2 + k].take(pairs[:, k]) for k in range(4))
        rest = rest[size[rest] > at + 8]
        if not len(rest):
            return _mixed(total)
    total = _mixed(total)
    own = np.append(0, np.cumsum(size[rest]))
    long = np.repeat(start[rest] - own[:-1], size[rest]) + np.arange(own[-1])
    total[rest] = _ordered_sum(_BYTES[data[long]], own[:-1])
    return total


@dataclass
class Lines:
    """Texts cut into words and lines. ``text_lines`` has each text's first line, then their number."""

    start: np.ndarray       # of each word, in bytes from the first text on
    end: np.ndarray
    words: np.ndarray       # hashes
    breaks: np.ndarray      # whether a line break follows the word
    first: np.ndarray       # each line's first word, then the number of words
    lines: np.ndarray       # hashes
    text_lines: np.ndarray


def cut_texts(texts: pa.Array) -> Lines:
    """Words and lines of UTF-8 ``texts``. White space between words does not count."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = (data == 32) | (data - np.uint8(9) < 5)
    stop = np.zeros(len(data) + 1, bool)        # a word can't go on over these places
    stop[offsets] = True
    marked = np.zeros(len(data) + 1, bool)
    if (data > 0xD7).any():
        for mark in _MARKS:
            hit = np.ones(max(len(data) - len(mark) + 1, 0), bool)
            for k, byte in enumerate(mark):
                hit &= data[k:k + len(hit)] == byte
            marked[len(mark):len(mark) + len(hit)] |= hit
    stop |= marked
    start = np.flatnonzero(~space & (np.append(True, space[:-1])[:len(data)] | stop[:-1]))
    end = np.flatnonzero(~space & (np.append(space[1:], True)[:len(data)] | stop[1:])) + 1
    if not len(start):
        none = np.zeros(0, np.uint64)
        return Lines(start, end, none, np.zeros(0, bool), np.zeros(1, np.int64), none, np.zeros(len(texts) + 1, np.int64))
    words = _word_hashes(data, start, end)
    text_words = np.searchsorted(start, offsets)    # each text's first word, then their number
    # A line break belongs to the word before it.
    before = np.searchsorted(start, np.flatnonzero(data == 10)) - 1
    breaks = np.zeros(len(start), bool)
    breaks[before[before >= 0]] = True
    ends = breaks | marked[end]
    ends[text_words[text_words > 0] - 1] = True
    # The last character, without quotes and brackets that close behind it.
    word = np.flatnonzero(_MAY_END[data[end - 1]])
    begin, last = start[word], end[word] - 1
    for _ in range(2):
        wide = (data[last] == 0x9D) | (data[last] == 0x99)
        wide &= (last - begin > 2) & (data[last - 1] == 0x80) & (data.take(last - 2, mode="clip") == 0xE2)
        last = last - np.where(wide, 3, (_CLOSERS[data[last]] & (last > begin)).astype(np.int64))
    ends[word] |= _STOPS[data[last]] & (last > begin) & _INNER[data[last - 1]]
    begins = np.append(True, ends[:-1])
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, len(words)))
    if sizes.max() > LONG_LINE:
        line = np.repeat(np.where(sizes > LONG_LINE, np.arange(len(first)), -1), sizes)
        # Words of long lines that have AROUND words of their line on both sides.
        inner = np.flatnonzero((line[AROUND:-AROUND] >= 0) & (line[:-2 * AROUND] == line[2 * AROUND:])) + AROUND
        for k in range(1, AROUND + 1):
            inner = inner[(words[inner] < words[inner - k]) & (words[inner] <= words[inner + k])]
        begins[inner] = True
        first = np.flatnonzero(begins)
    return Lines(start, end, words, breaks, np.append(first, len(words)), _ordered_sum(words, first),
                 np.searchsorted(first, text_words))


def line_runs(cut: Lines, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest run of lines from each line on that has ``least`` words, within its text: its
    first line, the one behind it, and a hash."""
    text_end = np.repeat(cut.text_lines[1:], np.diff(cut.text_lines))
    begin = np.arange(len(cut.lines))
    stop = np.searchsorted(cut.first, cut.first[:-1] + least)
    begin, stop = begin[stop <= text_end], stop[stop <= text_end]
    total = np.zeros(len(begin), np.uint64)
    for k in range(int((stop - begin).max(initial=0))):
        inside = begin + k < stop
        total[inside] += cut.lines[begin[inside] + k] * _PLACES[k]
    return begin, stop, total


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs``, given by rising first number, whose second rises too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        before.append(ends[at - 1] if at else -1)
        tops[at:at + 1], ends[at:at + 1] = [b], [k]
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


def patience(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned positions of two sequences. A stretch without a line that is unique in both
    is aligned from its ends only."""
    found, open_ranges = [], [(0, len(a), 0, len(b))]
    while open_ranges:
        a0, a1, b0, b1 = open_ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[k]: k for k in range(b0, b1) if once_b[b[k]] == 1}
        anchors = _rising([(k, place[a[k]]) for k in range(a0, a1) if once_a[a[k]] == 1 and a[k] in place])
        if anchors:
            found += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            open_ranges += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(found)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of about TEXT_BYTES of ``_text``, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["_text"]).to_numpy().astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + TEXT_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _list_links(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """What can link a text to others, each once: its lines (short ones with those that follow), and
    runs of at least two lines that make a passage. The latter have odd hashes."""
    for batch in _parts(batches):
        cut = cut_texts(batch["_text"])
        text = np.repeat(np.arange(len(batch)), np.diff(cut.text_lines))
        begin, _, short = line_runs(cut, min_words)
        start, stop, long = line_runs(cut, max(min_words, PASSAGE_WORDS))
        several = stop - start > 1
        row = np.concatenate([text[begin], text[start[several]]])
        link = np.concatenate([short & ~np.uint64(1), long[several] | np.uint64(1)])
        order = np.lexsort((link, row))
        row, link = row[order], link[order]
        new = np.append(True, (row[1:] != row[:-1]) | (link[1:] != link[:-1]))[:len(row)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(link[new].view(np.int64)), *(batch[c].take(pa.array(row[new])) for c in _KEY)], ["link", *_KEY])


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common at their start; few count as none."""
    n, size = 0, 64
    while True:
        x, y = a[n:n + size], b[n:n + size]
        m = min(len(x), len(y))
        same = x[:m] == y[:m]
        if not same.all() or m < size:
            n += m if same.all() else int(same.argmin())
            return n if n >= CHANCE else 0
        n += size


class Text:
    """One of the texts of ``cut``: its words and lines, and which words are ``gone``. A negative
    number stands for a text that was not cut and stays whole."""

    def __init__(self, cut: Lines, number: int, data: pa.Scalar):
        low, high = cut.text_lines[number:number + 2] if number >= 0 else (0, 0)
        a, b = cut.first[low], cut.first[high]
        self.data = data
        self.first = cut.first[low:high + 1] - a
        self.lines, self.words = cut.lines[low:high], cut.words[a:b]
        self.start, self.end, self.breaks = cut.start[a:b], cut.end[a:b], cut.breaks[a:b]
        self.gone = np.zeros(b - a, bool)

    def remove_shared(self, other: Text, min_words: int) -> bool:
        """Mark the blocks that ``other`` has too, and say whether there were any."""
        found, mine, theirs = False, self.lines.tolist(), other.lines.tolist()
        both = {*mine} & {*theirs}
        # A block may grow up to the next line that both have: that is aligned by itself.
        limits = [k for k, line in enumerate(mine) if line in both]
        left = self._whole(limits)
        places = [k for k, line in enumerate(theirs) if line in both]
        while left:
            pairs = patience([mine[k] for k in left], [theirs[k] for k in places])
            if not pairs:
                break
            aligned = [(left[a], places[b]) for a, b in pairs]
            starts = [k for k, (i, j) in enumerate(aligned) if not k or aligned[k - 1] != (i - 1, j - 1)]
            for start, stop in zip(starts, [*starts[1:], len(aligned)]):
                (i, j), (x, y) = aligned[start], aligned[stop - 1]
                a, b = int(self.first[i]), int(self.first[x + 1])
                c, d = int(other.first[j]), int(other.first[y + 1])
                before, after = bisect_left(limits, i), bisect_left(limits, x + 1)
                low = self.first[limits[before - 1] + 1] if before else 0
                high = self.first[limits[after]] if after < len(limits) else len(self.words)
                if low < a and c:
                    a -= _equal_words(self.words[low:a][::-1], other.words[:c][::-1])
                if b < high and d < len(other.words):
                    b += _equal_words(self.words[b:high], other.words[d:])
                if b - a >= min_words:
                    self.gone[a:b] = found = True
            done = {i for i, _ in aligned}
            left = self._whole([k for k in left if k not in done])
        return found

    def _whole(self, lines: list[int]) -> list[int]:
        """Those of ``lines`` that no word is gone from."""
        if not lines or not self.gone.any():
            return lines
        gone = np.logical_or.reduceat(self.gone, self.first[:-1]).tolist()
        return [k for k in lines if not gone[k]]

    def rest(self) -> tuple[str, int]:
        """The text without the words that are gone, and how many whole lines that took."""
        text = self.data.as_py()
        if not self.gone.any():
            return text.decode(), 0
        # A line break goes with its line, unless a part of that stays.
        whole = np.append(0, np.flatnonzero(self.breaks[:-1]) + 1)
        emptied = np.repeat(np.logical_and.reduceat(self.gone, whole), np.diff(np.append(whole, len(self.gone))))
        base, kept, at = self.start[0] - (len(text) - len(text.lstrip(b" \t\n\x0b\f\r"))), [], 0
        # Words that go together, up to a line break.
        firsts = np.flatnonzero(self.gone & (np.append(True, self.breaks[:-1]) | ~np.append(False, self.gone[:-1])))
        lasts = np.flatnonzero(self.gone & (self.breaks | ~np.append(self.gone[1:], False)))
        for word, k in zip(firsts.tolist(), lasts.tolist()):
            start, end = int(self.start[word] - base), int(self.end[k] - base)
            following = int(self.start[k + 1] - base) if k + 1 < len(self.start) else len(text)
            if not self.breaks[k]:
                end = following
            elif emptied[k]:
                end = text.index(b"\n", end) + 1
            kept.append(text[at:start])
            at = end
        left = b"".join([*kept, text[at:]])
        removed = int(np.logical_and.reduceat(self.gone, self.first[:-1]).sum())
        return (left if text.endswith(b"\n") else left.removesuffix(b"\n")).decode(), removed


def _align(batches: Iterator[pa.RecordBatch], min_words: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows come by document: first its own, then the texts of those it is linked to."""
    key, text, rows, partners = None, None, [], []

    def finish() -> list[dict]:
        if text is None:
            return []
        left, removed = text.rest()
        return [{"_row": row.as_py(), "text": left, "removed_lines": removed,
                 "repeats_of": sorted({p for p in partners if p < NO_ID}) if partners else None} for row in rows]

    for batch in _parts(batches):
        # Texts that nothing follows to compare with need not be cut. The last one's partners may come yet.
        linked = batch["_partner"].is_valid().to_numpy(zero_copy_only=False)
        needed = linked | np.append(linked[1:], True)
        cut, out = cut_texts(batch["_text"].filter(pa.array(needed))), []
        place = np.where(needed, np.cumsum(needed) - 1, -1)
        keys = zip(*(batch[c].to_pylist() for c in _KEY), batch["_partner"].to_pylist())
        for number, (doc, copy, partner) in enumerate(keys):
            if partner is None:
                if (doc, copy) != key:
                    out += finish()
                    key, text, rows, partners = (doc, copy), None, [], []
                # Equal rows are one document; only the last is sure to have been cut.
                text = Text(cut, place[number], batch["_text"][number])
                rows.append(batch["_row"][number])
            elif text.remove_shared(Text(cut, place[number], batch["_text"][number]), min_words):
                partners.append(partner)
        yield pa.RecordBatch.from_pylist(out, schema)
    yield pa.RecordBatch.from_pylist(finish(), schema)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``text`` freed of blocks that an earlier document has, ``removed_lines``,
    and ``repeats_of``, the ids of the documents that had them.

    Earlier means a smaller ``doc_id``; rows without one come last. Documents are compared if they
    share a line that at most RARE documents have, or several lines in a row with PASSAGE_WORDS words.
    So a common sentence on its own stays. A block takes in the words beside it that both documents
    have, if there are CHANCE or more. ``removed_lines`` counts lines removed whole. White space
    does not count. Blocks of fewer than ``min_words`` words stay. A null text becomes empty.
    Equal rows with one id are one document, and none is removed for the other. Input columns
    named like the two new ones are replaced.
    """
    names = [c for c in docs.columns if c not in ("text", "removed_lines", "repeats_of")]
    keyed = docs.select(
        F.struct(*names).alias("_row"), text_or_empty().cast("binary").alias("_text"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).bitwiseAND(F.lit(NO_ID - 1)) + NO_ID).alias("_doc"),
        F.hash(text_or_empty()).alias("_copy"))
    least = max(min_words, 1)
    links = keyed.select(*_KEY, "_text").mapInArrow(
        lambda batches: _list_links(batches, least), "link bigint, _doc bigint, _copy int")
    having = Window.partitionBy("link")
    pairs = durable(
        links.select(*_KEY, "link", F.min(F.struct(*_KEY)).over(having).alias("_first"), F.count(F.lit(1)).over(having).alias("_n"))
        .filter((F.col("_n") <= RARE) | (F.col("link").bitwiseAND(F.lit(1)) == 1))
        .filter(F.struct(*_KEY) != F.col("_first")).select(*_KEY, "_first").distinct())
    schema = T.StructType([
        keyed.schema["_row"], T.StructField("text", T.StringType()), T.StructField("removed_lines", T.IntegerType()),
        T.StructField("repeats_of", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)
    texts, compared, alone = keyed.select(F.struct(*_KEY).alias("_first"), "_text"), keyed, None
    if pairs.count() <= BROADCAST_PAIRS:
        # Texts that are compared with none, or that none is compared with, can then stay where they are.
        linked = F.broadcast(pairs.select(*_KEY).distinct())
        texts = texts.join(F.broadcast(pairs.select("_first").distinct()), "_first", "left_semi")
        compared = keyed.join(linked, _KEY, "left_semi")
        alone = keyed.join(linked, _KEY, "left_anti").select(
            "_row", F.col("_text").cast("string").alias("text"), F.lit(0).alias("removed_lines"),
            F.lit(None).cast("array<bigint>").alias("repeats_of"))
    partners = pairs.join(texts, "_first").select(*_KEY, F.col("_first._doc").alias("_partner"), "_text")
    both = compared.withColumn("_partner", F.lit(None).cast("long")).unionByName(partners, allowMissingColumns=True)
    cleaned = (both.select(*_KEY, "_partner", "_row", "_text").repartition(*_KEY)
               .sortWithinPartitions(*_KEY, F.asc_nulls_first("_partner"))
               .mapInArrow(lambda batches: _align(batches, least, arrow), schema))
    if alone is not None:
        cleaned = cleaned.unionByName(alone)
    return cleaned.select("_row.*", "text", "removed_lines", "repeats_of")

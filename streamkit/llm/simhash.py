"""Near duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Two fingerprints that differ in at most d bits agree in full on two of any d + 2 blocks
of their bits. The top of the index is therefore a node for each pair of blocks and
each pattern there; a fingerprint goes to one node of every pair, and every link lies
within some node. A node that is too full for one task is split by further blocks in
the same way, which again loses no link.

Below a top node, fingerprints are sorted by their rank in the Gray code, which brings
codes with equal leading patterns together. Runs of them form nodes that keep the bits
all members share; a parent takes over what its children have in common. A search goes
down from the top, adds up the differing shared bits, and drops a whole group once
they exceed the distance, or once all its members are known to belong with the code
searched for. A dense cluster thus costs about one search for each code, not each pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.inputs import durable, utf8
from streamkit.operators.graph import connected_components

FAN_OUT = 16
MAX_NODE_ROWS = 1 << 20
SEARCH_ROWS = 256


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """SimHash of the word shingles of ``text``, repeats included; 0 without words."""
    words = text.lower().split()  # of bytes: A-Z only, and the six ASCII white-space characters
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, code`` for every row: the fingerprint as a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words, seed)
                              for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, code bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the sequence of the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over codes in Gray order.

    ``levels`` go from the codes up; each holds a node's first bits in common (``own``,
    without those its parent already has) and the pattern there.
    """

    def __init__(self, codes: np.ndarray):
        masks, patterns = [np.full(len(codes), ~np.uint64(0))], [codes]
        while len(masks[-1]) > FAN_OUT:
            starts = np.arange(0, len(masks[-1]), FAN_OUT)
            ones = np.bitwise_and.reduceat(patterns[-1], starts)
            some = np.bitwise_or.reduceat(patterns[-1], starts)
            shared = np.bitwise_and.reduceat(masks[-1], starts) & ~(ones ^ some)
            masks.append(shared)
            patterns.append(ones & shared)
        self.patterns = patterns
        self.own = [m & ~np.repeat(up, FAN_OUT)[:len(m)] for m, up in zip(masks, masks[1:])]
        self.own.append(masks[-1])

    def _common_roots(self, roots: np.ndarray) -> list[np.ndarray]:
        """For each level, the root that all codes below a node have, or -1."""
        levels = [roots]
        for own in self.own[1:]:
            starts = np.arange(0, len(levels[-1]), FAN_OUT)
            low = np.minimum.reduceat(levels[-1], starts)
            levels.append(np.where(low == np.maximum.reduceat(levels[-1], starts), low, -1))
        return levels

    def search(self, queries: np.ndarray, distance: int, query_roots: np.ndarray,
               roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, code position) at most ``distance`` bits apart, without
        those whose roots are equal already."""
        common = self._common_roots(roots)
        top = len(self.own[-1])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        spent = np.zeros(len(query), np.uint8)
        for level in range(len(self.own) - 1, -1, -1):
            if level < len(self.own) - 1:
                query, spent = np.repeat(query, FAN_OUT), np.repeat(spent, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                real = node < len(self.own[level])
                query, node, spent = query[real], node[real], spent[real]
            apart = (queries[query] ^ self.patterns[level][node]) & self.own[level][node]
            spent = spent + np.bitwise_count(apart)
            near = (spent <= distance) & (common[level][node] != query_roots[query])
            query, node, spent = query[near], node[near], spent[near]
        return query, node


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]``; a set's root is its smallest member."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def linked_roots(codes: np.ndarray, distance: int) -> np.ndarray:
    """For codes in Gray order, the position of the first code of each one's group."""
    index, roots = GrayIndex(codes), np.arange(len(codes))
    start, step = 0, FAN_OUT
    while start < len(codes):
        some = slice(start, start + step)
        query, found = index.search(codes[some], distance, roots[some], roots)
        roots = _merge(roots, query + start, found)
        start, step = start + step, min(2 * step, SEARCH_ROWS)
    return roots


def _node_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each top node; rows come sorted by node. A node with n fingerprints
    gives n - 1 links at most, enough to connect each group."""
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        starts, ends = np.r_[0, new], np.r_[new, len(rows)]
        a, b = [], []
        pairs = starts[ends - starts == 2]
        codes = rows[:, 2].view(np.uint64)
        close = pairs[np.bitwise_count(codes[pairs] ^ codes[pairs + 1]) <= distance]
        a.append(rows[close, 3])
        b.append(rows[close + 1, 3])
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            own, heads = codes[start:end], rows[start:end, 3]
            order = np.argsort(gray_rank(own), kind="stable")
            roots, heads = linked_roots(own[order], distance), heads[order]
            moved = roots != np.arange(len(roots))
            a.append(heads[moved])
            b.append(heads[roots[moved]])
        a, b = np.concatenate(a), np.concatenate(b)
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["src", "dst"])

    for batch in batches:
        if batch.num_rows:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            held.append(rows)
            if (rows[0, :2] != rows[-1, :2]).any():
                rows = np.concatenate(held)
                cut = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))[-1] + 1
                yield from links(rows[:cut])
                held = [rows[cut:]]
    if held:
        yield from links(np.concatenate(held))


def _blocks(bits: Iterable[int], count: int) -> list[int]:
    """``bits`` dealt into ``count`` masks of neighbouring bits."""
    return [sum(1 << int(b) for b in part) for part in np.array_split(list(bits), count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _split(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Send each row to ``distance + 1`` finer nodes. Codes that agree on its node's bits
    and link differ in ``distance`` of the rest at most, so they meet in one of these."""
    finer: dict[int, np.ndarray] = {}
    for batch in batches:
        mask, code, head = (batch.column(c).to_numpy() for c in ("mask", "code", "head"))
        for m in np.unique(mask).tolist():
            if m not in finer:
                free = [k for k in range(64) if not m >> k & 1]
                finer[m] = np.array([m | _signed(b) for b in _blocks(free, distance + 1)], np.int64)
        masks = np.stack([finer[m] for m in mask.tolist()]).ravel() if len(mask) else mask
        code, head = np.repeat(code, distance + 1), np.repeat(head, distance + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (masks, code & masks, code, head)], ["mask", "pattern", "code", "head"])


def near_links(codes: DataFrame, distance: int = 3, max_node_rows: int = MAX_NODE_ROWS) -> DataFrame:
    """``src, dst`` links between the heads of ``codes(code, head)``, enough to connect all
    codes that a chain of steps of at most ``distance`` bits connects."""
    pairs = [a | b for a, b in itertools.combinations(_blocks(range(64), distance + 2), 2)]
    masks = F.array(*(F.lit(_signed(m)).cast("long") for m in pairs))
    nodes = (codes.withColumn("mask", F.explode(masks))
             .select("mask", F.col("code").bitwiseAND(F.col("mask")).alias("pattern"), "code", "head"))
    done = []
    while True:
        full = durable(nodes.groupBy("mask", "pattern").count()
                       .filter(F.col("count") > max_node_rows).select("mask", "pattern"))
        if full.isEmpty():  # at the latest when a node has so few free bits that it can't be full
            break
        done.append(nodes.join(full, ["mask", "pattern"], "left_anti"))
        crowded = nodes.join(full, ["mask", "pattern"], "left_semi").select("mask", "pattern", "code", "head")
        # One finer node can be reached from several crowded ones.
        nodes = durable(crowded.mapInArrow(lambda rows: _split(rows, distance), crowded.schema).distinct())
    for part in done:
        nodes = nodes.unionByName(part)
    nodes = nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    return nodes.mapInArrow(lambda rows: _node_links(rows, distance), "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                    seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Texts are lower-cased (A-Z) and cut at ASCII white space. A bit of the fingerprint is
    set if it is in over half of the shingles' hashes. Documents whose fingerprints differ
    in at most ``distance`` bits are linked, directly or through others, and
    ``component_id`` is the smallest id of such a group. Null and blank texts have the
    fingerprint zero and are linked like any others. Rows without an id take the id of
    their group, or null if nothing in it has one; rows with one id are one document.
    """
    coded = durable(fingerprints(docs, shingle_words, seed))
    heads = durable(coded.groupBy("code").agg(F.min("doc_id").alias("head")))
    # A document whose rows differ joins their codes.
    named = coded.filter(F.col("doc_id").isNotNull())
    several = named.groupBy("doc_id").agg(F.min("code").alias("dst"), F.max("code").alias("_most")).filter("dst < _most")
    same_id = named.join(several, "doc_id").select(F.col("code").alias("src"), "dst")
    links = near_links(heads.select("code", F.col("code").alias("head")), distance).unionByName(same_id)
    groups = connected_components(links).withColumnRenamed("id", "code")
    grouped = durable(heads.join(groups, "code", "left").select(
        "code", "head", F.coalesce("component", "code").alias("group")))
    smallest = grouped.groupBy("group").agg(F.min("head").alias("component_id"))
    labels = grouped.join(smallest, "group").select("code", "component_id")
    return coded.join(labels, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")

"""SimHash groups against brute force. All texts are made up for the tests."""

import collections
import random

import numpy as np
import pytest
import xxhash

from streamkit.llm.simhash import (
    GrayIndex, fingerprint, gray_rank, linked_roots, near_duplicates, near_links)


def _components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    counts = collections.Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(shingles))


def test_index_finds_what_a_full_search_finds():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    codes = np.unique(np.concatenate([base, *(base ^ np.uint64(1 << int(a) | 1 << int(b))
                                              for a, b in rng.integers(0, 64, (60, 2)))]))
    codes = codes[np.argsort(gray_rank(codes))]
    assert [int(gray_rank(np.array([k ^ k >> 1], np.uint64))[0]) for k in range(9)] == list(range(9))
    query, found = GrayIndex(codes).search(codes, 3, np.full(len(codes), -2), np.arange(len(codes)))
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 3
    assert {*zip(query.tolist(), found.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(near)))}
    expected = _components(range(len(codes)), np.argwhere(near).tolist())
    assert linked_roots(codes, 3).tolist() == [expected[i] for i in range(len(codes))]


@pytest.mark.parametrize("max_node_rows", [4096, 100])
def test_full_nodes_are_split_without_losing_links(spark, max_node_rows):
    draw = random.Random(9)
    codes = {draw.getrandbits(64) for _ in range(50)}
    start = draw.getrandbits(64)
    for _ in range(150):  # a chain and a dense cluster
        start ^= 1 << draw.randrange(12)
        codes.add(start)
    codes = sorted(codes)
    rows = [(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)]
    links = near_links(spark.createDataFrame(rows, "code bigint, head bigint"), 3, max_node_rows).collect()
    near = [(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes[:i]) if (a ^ b).bit_count() <= 3]
    assert _components(range(len(codes)), [(r.src, r.dst) for r in links]) == _components(range(len(codes)), near)


def test_groups_equal_brute_force(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "Éa b c É"), (None, "one")]
    for k in range(12):
        text = draw.choices(words, k=400)
        rows.append((10 * k + 20, " ".join(text)))
        text[draw.randrange(400)] = "changed"
        rows.append((10 * k + 21, "\n".join(text).upper()))
        rows.append((10 * k + 22, " ".join(text[:200])))
    rows.append((900, "long " * 50_000))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(got) == len(rows)
    codes = {i: _plain_fingerprint(t or "") for i, t in rows if i is not None}
    assert {i: got[i].fingerprint for i in codes} == {i: f"{c:016x}" for i, c in codes.items()}
    near = [(i, j) for i in codes for j in codes if i > j and (codes[i] ^ codes[j]).bit_count() <= 3]
    assert {i: got[i].component_id for i in codes} == _components(codes, near)
    assert got[None].component_id == got[4].component_id
    assert fingerprint(b"", 3, 42) == 0
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_and_rows_with_one_id_connect_groups(spark, monkeypatch):
    rows = [(1, 0b1), (2, 0b1 << 40 | 0xFF), (5, 0b1), (5, 0b1 << 40 | 0xFF), (None, 0b11),
            (7, 0b1111 << 20), (None, 0b1111111 << 20), (8, 0b1111111111 << 20), (None, 0xFFFF << 44)]
    codes = spark.createDataFrame(rows, "doc_id bigint, code bigint")
    monkeypatch.setattr("streamkit.llm.simhash.fingerprints", lambda *_: codes)
    got = {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in near_duplicates(codes).collect()}
    assert [got[row] for row in rows] == [1, 1, 1, 1, 1, 7, 7, 7, None]

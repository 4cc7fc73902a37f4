"""Benchmark passages in documents, against a plain edit-distance search.
All texts are made up for the tests."""

import collections
import random
import tracemalloc

import numpy as np
import pytest

from streamkit.llm.decontamination import Q, PassageIndex, benchmark_matches, edit_distance_in


def _plain(passage, region):
    row = [0] * (len(region) + 1)
    for i, a in enumerate(passage, 1):
        row, up = [i], row
        for j, b in enumerate(region, 1):
            row.append(min(up[j] + 1, row[-1] + 1, up[j - 1] + (a != b)))
    return min(row)


def test_alignment_equals_the_full_table():
    draw = random.Random(4)
    for _ in range(60):
        passage = bytes(draw.choices(b"abc", k=draw.randrange(1, 25)))
        region = bytearray(draw.choices(b"abc", k=5)) + passage + bytes(draw.choices(b"abc", k=6))
        for _ in range(draw.randrange(4)):
            region[draw.randrange(len(region))] = ord("x")
        found = edit_distance_in(passage, bytes(region), 50)
        assert found[0] == _plain(passage, region)
        assert _plain(passage, region[found[1]:found[2]]) == found[0]


@pytest.mark.parametrize("slice_bytes", [8_000_000, 500])
def test_finds_edited_copies_and_leaves_clean_texts(spark, slice_bytes):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(500)]
    items = [(i, " ".join(draw.choices(words, k=30))) for i in range(8)]
    docs, expected = [(0, None, None), (1, "", 1), (2, "x" * 200_000, 1)], {}
    for n in range(80):
        text = " ".join(draw.choices(words, k=draw.randrange(5, 300)))
        if n % 2:
            item, passage = items[n % 8]
            copy = list(passage.upper().replace(" ", "\n", 3) if n % 3 else passage)
            for _ in range(n % 5):
                copy[draw.randrange(len(copy))] = "z"
            expected[10 + n] = (item, len(text) + 2, len(text) + 2 + len(copy))
            text = f"{text} é{''.join(copy)} {text}"
        docs.append((10 + n, text, n))
    got = benchmark_matches(
        spark.createDataFrame(docs, "doc_id bigint, text string, item_id int"),
        spark.createDataFrame([*items, (90, None), (91, "short"), (None, "never seen anywhere")],
                              "item_id bigint, text string"), slice_bytes=slice_bytes).collect()
    assert len(got) == len(expected)
    for r in got:
        item, start, end = expected[r.doc_id]
        assert r.item_id == item and abs(r.start - start) <= r.edits and abs(r.end - end) <= r.edits


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text that is here")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some text that is here")], "item_id bigint, text string")
    assert benchmark_matches(docs, items.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs.union(docs), items).count() == 2


def test_bands_count_every_shared_gram():
    draw = random.Random(6)
    texts = [bytes(draw.choices(b"ab", k=60)), b"-" * 90, b"ab" * 30, bytes(draw.choices(b"abcdef", k=70))]
    index = PassageIndex(list(enumerate(texts)), 0.08)
    data = np.frombuffer(b"ab" * 40 + texts[0] + b"-" * 120 + texts[3], np.uint8)
    for shift in (0, 1):
        expected = collections.Counter()
        for i, text in enumerate(texts):
            width = int(index.edits[i]) + 1
            for a in range(len(data) - Q + 1):
                for p in range(len(text) - Q + 1):
                    if data[a:a + Q].tobytes() == text[p:p + Q]:
                        expected[i, (a - p + index.longest - 1 + shift * width) // (2 * width)] += 1
        got = collections.Counter()
        for at, entry in index.shared(data):
            for _, i, band, n in index.bands(np.zeros(len(at), int), at, entry, shift).T.tolist():
                got[i, band] += n
        assert +got == expected


def test_repetitive_texts_take_little_memory():
    index = PassageIndex([(1, b"-" * 1000), (2, b"= " * 400)], 0.08)
    data = np.frombuffer(b"-" * 1_000_000 + b"= " * 100_000, np.uint8)
    tracemalloc.start()
    found = list(index.matches(data, np.array([0, len(data)])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {item for _, item, *_ in found} == {1, 2} and all(edits == 0 for *_, edits in found)
    assert peak < 400_000_000

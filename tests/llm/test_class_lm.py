"""The class language model against plain counts and on held-out text made up for the tests."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamkit.llm import class_lm
from streamkit.llm.class_lm import CLASSES, ClassModel, exchange, likelihood, score_texts


def test_exchange_finds_words_with_the_same_neighbours():
    rng = np.random.default_rng(2)
    kinds = rng.integers(0, 4, 300)
    habits = rng.dirichlet(np.full(2 * CLASSES, 0.1), 4)
    near = np.stack([rng.multinomial(200, habits[k]) for k in kinds]).reshape(300, 2, CLASSES)
    classes = exchange(near, rng.integers(0, 8, 300))
    assert len({*zip(kinds.tolist(), classes.tolist())}) == len(set(classes.tolist()))  # no class mixes kinds


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(3)
    classes = rng.integers(0, CLASSES, 500)
    near = rng.integers(0, 5, (500, 2, CLASSES))
    words = near[:, 0].sum(axis=1)  # here every unit is one word
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, classes, near[:, 0])
    model = ClassModel(pairs, np.bincount(classes, minlength=CLASSES))
    within = np.zeros(CLASSES)
    np.add.at(within, classes, words + 0.5)
    assert np.allclose((10**model.step).sum(axis=1), 1)
    assert np.allclose((within + 0.5) / 10**model.room, 1)


def test_coded_tokens_equal_plain_ones(monkeypatch):
    """Also on odd white space and bytes that are no UTF-8, and in whatever lots the texts come."""
    texts = [b"", b" ", b"a B\x0bc\x1cd\x85 ", b"\tX x\r\n\x00", b"\xff\xa0 \xc3\x84", b"end"] * 3
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"]).slice(1)
    for held in (1, 12, 1 << 20):
        monkeypatch.setattr(class_lm, "HELD_BYTES", held)
        found = []
        for some, tokens in class_lm.coded_tokens(batch):
            words = tokens.words.take(pa.array(tokens.word)).to_pylist()
            parts = [p.tolist() for p in np.split(np.array(words, object), tokens.ends + 1)[:-1]]
            assert len(parts) == some.num_rows
            found += parts
        assert found == [class_lm.tokens_of(t) for t in texts[1:]]


def test_words_are_looked_up_once_for_many_texts():
    """Most of the time went into looking up every single token."""
    batch = pa.RecordBatch.from_arrays([pa.array([b"one two two"] * 1000, pa.binary())], ["text"])
    (_, tokens), = class_lm.coded_tokens(batch)
    assert sorted(tokens.words.to_pylist()) == [b"\n", b"one", b"two"] and len(tokens.word) == 4000


def test_likelihood_rises_with_each_pass():
    rng = np.random.default_rng(7)
    kinds = rng.integers(0, 12, 400)
    follows = rng.dirichlet(np.full(12, 0.2), 12)
    kind, words = 0, []
    for _ in range(40_000):
        kind = rng.choice(12, p=follows[kind])
        words.append(rng.choice(np.flatnonzero(kinds == kind)))
    words = np.array(words)

    def near(classes):
        found = np.zeros((400, 2, CLASSES), np.int64)
        np.add.at(found, (words[1:], 0, classes[words[:-1]]), 1)
        np.add.at(found, (words[:-1], 1, classes[words[1:]]), 1)
        return found

    classes, seen = rng.integers(0, 12, 400), []
    for _ in range(3):
        seen.append(likelihood(near(classes), classes))
        classes = exchange(near(classes), classes)
    assert seen == sorted(seen) and seen[1] > seen[0]


@pytest.mark.parametrize("listed", [96, 150, 100_000])
def test_score_equals_a_plain_computation(spark, listed):
    """Also for words that aren't clustered, or not even listed, where their own class counts."""
    sizes = class_lm.Sizes(units=96, listed=listed, endings=32)
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdef", k=draw.randrange(2, 6))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, weights=range(1, 401), k=draw.randrange(60))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    learn = F.col("doc_id") % 4 != 0
    table, others = class_lm.learn_classes(docs.filter(learn).select(F.col("text").cast("binary").alias("text")), sizes)
    class_of = {w: int(table.classes[k]) for w, k in table.place.items()} | {r["word"]: r["class"] for r in others.collect()}

    training = [class_lm.tokens_of(t.encode()) for i, t in enumerate(texts) if i % 4]
    counts = collections.Counter(w for tokens in training for w in tokens)
    assert set(class_of) == set(counts)  # every training word has a class of its own

    def kind(word):
        return class_of[word] if word in class_of else int(table.endings[class_lm.ending_of(word, 32)])

    pairs, size, distinct = collections.Counter(), collections.Counter(), collections.Counter(map(kind, counts))
    for tokens in training:
        for before, word in zip([class_lm.TEXT_END, *tokens], tokens):
            pairs[kind(before), kind(word)] += 1
            size[kind(word)] += 1
    left = collections.Counter()
    for (before, _), n in pairs.items():
        left[before] += n
    for r in score_texts(docs, learn, sizes).collect():
        tokens = class_lm.tokens_of(texts[r.doc_id].encode())
        expected = sum(
            math.log10((pairs[kind(before), kind(word)] + 0.5) / (left[kind(before)] + 0.5 * CLASSES))
            + math.log10((counts[word] + 0.5) / (size[kind(word)] + 0.5 * (distinct[kind(word)] + 1)))
            for before, word in zip([class_lm.TEXT_END, *tokens], tokens))
        assert math.isclose(r.score, expected, rel_tol=1e-9)


def test_scores(spark):
    draw = random.Random(11)
    tongues = [["".join(draw.choices(letters, k=draw.randrange(2, 7))) for _ in range(400)]
               for letters in ("abcde", "fghij", "klmno")]
    rows = [(i, " ".join(draw.choices(tongues[i % 3], k=draw.randrange(5, 200)))) for i in range(600)]
    rows += [(1001, None), (1002, ""), (1003, "Never SEEN\tbefore\nÄ"), (1004, "abc " * 30_000), (1004, "abc")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id bigint, text string, score double")
    got = score_texts(docs.repartition(3), F.col("doc_id") % 5 != 1).collect()
    assert len(got) == len(rows)

    def tokens(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = collections.Counter(w for i, t in rows if i % 5 != 1 for w in tokens(t))
    total = sum(counts.values())
    room = total + 0.5 * (len(counts) + 1)
    by_id = {(r.doc_id, r.n_tokens): r for r in got}
    for doc_id, text in rows:
        own = tokens(text)
        r = by_id[doc_id, len(own)]
        assert r.held_out == (doc_id % 5 == 1) and r.train_tokens == total
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / room) for w in own), rel_tol=1e-9)
    held_out = [r for r in got if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)  # higher by over a tenth
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    unseen = score_texts(docs.limit(5), F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.held_out for r in unseen)

"""Scoring documents with a class-based word model.

Brown's model: the next word's class depends on the class before it, and the word on its
class, so P(word | before) = P(class | class before) * P(word | class). Exchange clustering
finds the classes: each word moves to the class that raises the corpus's likelihood most,
given the classes of its neighbours, until moves stop paying.

What grows with the corpus stays in Spark. The most frequent words are clustered together,
with the others grouped by ending, in counts of a fixed size. Then every other training word
gets the class that fits its own neighbours best; these words are a table, and texts get
their classes by a join. Only words that no training text has go by their ending.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.inputs import durable, utf8

TEXT_END = b"\n"  # no word, since words hold no white space
HELD_BYTES = 1 << 24
ENDING_BYTES = 3
CLASSES = 64
PASSES = 3
SUM_BLOCKS = 64
SUM_TASKS = 256
PRIOR = 0.5


class Sizes(NamedTuple):
    """How many of the most frequent words are clustered on their own, and how many every task knows;
    the groups of endings. None changes which words get a class of their own: all do."""

    units: int = 24_576
    listed: int = 1 << 18
    endings: int = 8_192


def tokens_of(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), then the end of the text."""
    return [*text.lower().split(), TEXT_END]


def ending_of(word: bytes, endings: int) -> int:
    return zlib.crc32(word[-ENDING_BYTES:]) % endings


def _joined(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``values`` in a row, and where each one starts; the last start is the end."""
    values = values.cast(pa.binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def _split(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values from their bytes in a row and their starts."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                 [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


class Tokens(NamedTuple):
    """The tokens of some texts, each as the number of its word in ``words``; where the texts end."""

    word: np.ndarray
    ends: np.ndarray
    words: pa.Array

    def distinct(self) -> list[bytes]:
        """``words`` as a list; by way of NumPy this takes a fraction of the time of ``to_pylist``."""
        return self.words.to_numpy(zero_copy_only=False).tolist()


def coded_tokens(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Rows of ``batch`` with the tokens of their ``text`` (as :func:`tokens_of` gives them), about
    ``HELD_BYTES`` of text at a time. Distinct words are few, so callers look up each just once."""
    starts = _joined(batch.column("text"))[1]
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + HELD_BYTES, "right")) - 1)
        some = batch.slice(row, stop - row)
        found = pc.ascii_split_whitespace(pc.ascii_lower(some.column("text").cast(pa.binary()).view(pa.string())))
        coded = found.flatten().dictionary_encode()
        word = coded.indices.to_numpy()
        real = pc.binary_length(coded.dictionary).to_numpy()[word] > 0  # blanks at either end leave empty parts
        sizes = np.diff(np.r_[0, np.cumsum(real)][found.offsets.to_numpy() - found.offsets[0].as_py()])
        ends = np.cumsum(sizes + 1) - 1
        tokens = np.full(ends[-1] + 1, len(coded.dictionary), np.int32)
        inside = np.ones(len(tokens), bool)
        inside[ends] = False
        tokens[inside] = word[real]
        yield some, Tokens(tokens, ends, pa.concat_arrays([coded.dictionary.cast(pa.binary()), pa.array([TEXT_END])]))
        row = stop


class Units:
    """Clustering units of the listed words, the most frequent first."""

    def __init__(self, listed: list[bytes], sizes: Sizes):
        self.words, self.endings = sizes.units, sizes.endings
        self.of = {w: k if k < self.words else self._by_ending(w) for k, w in enumerate(listed)}

    def _by_ending(self, word: bytes) -> int:
        return self.words + ending_of(word, self.endings)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.of.get, words, repeat(-1)), np.int32, len(words))
        for k in np.flatnonzero(found < 0).tolist():
            found[k] = self._by_ending(words[k])
        return found


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all tokens; each task counts its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in coded_tokens(batch):
                n = np.bincount(tokens.word, minlength=len(tokens.words))
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([tokens.words.take(pa.array(some)), pa.array(n[some])], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def neighbour_classes(texts: DataFrame, units, classes: np.ndarray) -> np.ndarray:
    """How often each unit follows, and precedes, a word of each class: units x 2 x classes.

    Tasks send their counts in blocks of units. A block's counts are added up as they arrive,
    first those of ``SUM_TASKS`` tasks, then these sums. The total, which reaches the driver, has the same size for any corpus.
    """
    shape = (len(classes), 2, CLASSES)
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, class_of, cells = units.value, shared.value, np.zeros(shape, np.int64).ravel()
        end = class_of[own([TEXT_END])]
        for batch in batches:
            for _, tokens in coded_tokens(batch):
                unit = own(tokens.distinct())[tokens.word]
                kind = class_of[unit]
                before = np.r_[end, kind[:-1]]  # each text comes after the end of another
                after = np.r_[kind[1:], end]
                inside = np.ones(len(unit), bool)
                inside[tokens.ends] = False  # nothing follows an end
                cells += np.bincount(unit * (2 * CLASSES) + before, minlength=len(cells))
                cells += np.bincount(unit[inside] * (2 * CLASSES) + CLASSES + after[inside], minlength=len(cells))
        lot = TaskContext.get().partitionId() // SUM_TASKS
        for block, part in enumerate(np.split(cells, SUM_BLOCKS)):
            if part.any():
                yield _block(lot, block, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for *key, cells in zip(batch.column("lot").to_pylist(), batch.column("block").to_pylist(), batch.column("cells")):
                part, key = np.frombuffer(zlib.decompress(cells.as_py()), np.int64), tuple(key)
                total[key] = total[key] + part if key in total else part
        for key, part in total.items():
            yield _block(*key, part)

    schema = "lot int, block int, cells binary"
    lots = texts.select("text").mapInArrow(count, schema).repartition("lot", "block").mapInArrow(add, schema)
    rows = (lots.withColumn("lot", F.lit(0)).repartition(SUM_BLOCKS // 4, "block")
            .mapInArrow(add, schema).toArrow())
    cells = np.zeros((SUM_BLOCKS, shape[0] * 2 * CLASSES // SUM_BLOCKS), np.int64)
    for block, part in zip(rows.column("block").to_pylist(), rows.column("cells")):
        cells[block] = np.frombuffer(zlib.decompress(part.as_py()), np.int64)
    return cells.reshape(shape)


def _block(lot: int, block: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lot], pa.int32()), pa.array([block], pa.int32()),
         pa.array([zlib.compress(cells.tobytes(), 1)], pa.binary())], ["lot", "block", "cells"])


def _habits(totals: np.ndarray) -> np.ndarray:
    """Log probability of each neighbour in each class, from the classes' ``totals``."""
    return np.log((totals + PRIOR) / (totals.sum(axis=1, keepdims=True) + PRIOR * totals.shape[1]))


def exchange(near: np.ndarray, classes: np.ndarray, sweeps: int = 8, batch: int = 256) -> np.ndarray:
    """Move units between classes while that raises the likelihood of ``near``, the counts of
    each unit's neighbours by class. Frequent units move first, a few at a time."""
    classes = classes.copy()
    flat = near.reshape(len(near), -1).astype(np.float64)
    sizes = flat.sum(axis=1)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    totals = np.zeros((CLASSES, flat.shape[1]))
    np.add.at(totals, classes, flat)
    for _ in range(sweeps):
        moved = 0
        for start in range(0, len(order), batch):
            some = order[start:start + batch]
            best = (flat[some] @ _habits(totals).T).argmax(axis=1)
            away = best != classes[some]
            units, old, new = some[away], classes[some][away], best[away]
            np.subtract.at(totals, old, flat[units])
            np.add.at(totals, new, flat[units])
            classes[units] = new
            moved += len(units)
        if moved < len(order) // 1000:
            break
    return classes


def _class_totals(near: np.ndarray, classes: np.ndarray) -> np.ndarray:
    totals = np.zeros((CLASSES, 2 * CLASSES))
    np.add.at(totals, classes, near.reshape(len(near), -1))
    return totals


def likelihood(near: np.ndarray, classes: np.ndarray) -> float:
    """Log likelihood of the corpus under ``classes``, up to a constant; ``near`` must have been
    counted with the same classes."""
    pairs = _class_totals(near, classes)[:, :CLASSES]
    whole, before, after = (x[x > 0] for x in (pairs, pairs.sum(axis=0), pairs.sum(axis=1)))
    return float((whole * np.log(whole)).sum() - (before * np.log(before)).sum() - (after * np.log(after)).sum())


def other_words(texts: DataFrame, units, classes: np.ndarray, near: np.ndarray) -> DataFrame:
    """``word, n, class`` of every word of ``texts`` that isn't clustered on its own: how often it
    occurs, and the class whose words have the most similar neighbours."""
    shared = texts.sparkSession.sparkContext.broadcast((classes, _habits(_class_totals(near, classes))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (class_of, _) = units.value, shared.value
        end = class_of[own([TEXT_END])]
        for batch in batches:
            for _, tokens in coded_tokens(batch):
                unit = own(tokens.distinct())[tokens.word]
                kind = class_of[unit]
                rare = unit >= own.words
                inside = rare.copy()
                inside[tokens.ends] = False  # nothing follows an end
                name = tokens.word.astype(np.int64) * (2 * CLASSES)
                key, n = np.unique(np.r_[(name + np.r_[end, kind[:-1]])[rare],
                                         (name + CLASSES + np.r_[kind[1:], end])[inside]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [tokens.words.take(pa.array(key // (2 * CLASSES))), pa.array((key % (2 * CLASSES)).astype(np.int32)),
                     pa.array(n)], ["word", "near", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, habits = shared.value
        for batch in batches:
            found = batch.column("found")
            row = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            cell, n = (c.to_numpy() for c in found.flatten().flatten())
            cells = np.bincount(row * (2 * CLASSES) + cell, n, len(found) * 2 * CLASSES).reshape(len(found), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(cells[:, :CLASSES].sum(axis=1).astype(np.int64)),
                 pa.array((cells @ habits.T).argmax(axis=1).astype(np.int32))], ["word", "n", "class"])

    # One shuffle serves both groupings; none of these words is frequent.
    return (texts.select("text").mapInArrow(count, "word binary, near int, n bigint").repartition("word")
            .groupBy("word", "near").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("found"))
            .mapInArrow(choose, "word binary, n bigint, class int"))


class Listed(NamedTuple):
    """The most frequent words with their counts and classes, and the classes of endings."""

    place: dict[bytes, int]
    n: np.ndarray
    classes: np.ndarray
    endings: np.ndarray


def learn_classes(training: DataFrame, sizes: Sizes = Sizes()) -> tuple[Listed, DataFrame]:
    """Classes of all words of ``training(text)``: the frequent ones, and a table ``word, n, class``
    of those that aren't clustered on their own, some of which are listed too."""
    counts = count_words(training)
    top = counts.orderBy(F.desc("n"), "word").limit(sizes.listed).toArrow()
    listed = top.column("word").to_pylist()
    units = training.sparkSession.sparkContext.broadcast(Units(listed, sizes))

    # The most frequent words start with classes of their own, all others share the last.
    classes = np.minimum(np.arange(sizes.units + sizes.endings), CLASSES - 1)
    near = neighbour_classes(training, units, classes)
    for number in range(PASSES - 1):
        start = classes
        if not number:  # spread the units by a first look at their neighbours
            start = np.where(classes < CLASSES - 1, classes, near[:, 0, :-1].argmax(axis=1))
        moved = exchange(near, start)
        counted = neighbour_classes(training, units, moved)
        if likelihood(counted, moved) <= likelihood(near, classes):
            break
        classes, near = moved, counted

    others = durable(other_words(training, units, classes, near))
    place = {word: k for k, word in enumerate(listed)}
    found = np.zeros(len(listed), np.uint8)
    found[:sizes.units] = classes[:min(len(listed), sizes.units)]
    if len(listed) > sizes.units:
        rest = others.orderBy(F.desc("n"), "word").limit(sizes.listed - sizes.units).toArrow()
        found[[place[word] for word in rest.column("word").to_pylist()]] = rest.column("class").to_numpy()
    return Listed(place, top.column("n").to_numpy(), found, classes[sizes.units:].astype(np.uint8)), others


class ClassModel:
    """Class transitions and sizes, from how often each class follows each (``pairs``) and
    how many distinct words it has (``kinds``)."""

    def __init__(self, pairs: np.ndarray, kinds: np.ndarray):
        self.step = np.log10((pairs + PRIOR) / (pairs.sum(axis=1, keepdims=True) + PRIOR * CLASSES))
        # Each class keeps a share for one unseen word, as the base model does for all.
        self.room = np.log10(pairs.sum(axis=0) + PRIOR * (kinds + 1))

    def score(self, kind: np.ndarray) -> float:
        """Log10 probability of a text's classes, less what its words take of them. The last is
        the text end's, which also comes before the first."""
        return float(self.step[np.roll(kind, 1), kind].sum() - self.room[kind].sum())


def score_texts(docs: DataFrame, learn: Column, sizes: Sizes = Sizes()) -> DataFrame:
    """One row for each row of ``docs(doc_id, text)``:

    * ``held_out``: whether ``learn`` is not true for it; only the others are learnt from,
    * ``n_tokens``, and ``n_known`` of them that the training texts have,
    * ``train_tokens``: tokens of all training texts,
    * ``base_score``: log10 probability by smoothed word frequencies alone,
    * ``score``: log10 probability by the class model,
    * ``perplexity``: of a token, by the class model.

    Tokens are words in lower case (A-Z) and one end for each text. Null texts are empty.
    Repeated rows are scored, and learnt from, each. Without training texts all tokens are
    unseen. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"),
                       F.coalesce(~learn, F.lit(True)).alias("held_out"))
    listed, others = learn_classes(rows.filter(~F.col("held_out")), sizes)
    coded = durable(_coded_texts(rows, listed, others))

    kinds = np.bincount(listed.classes[:sizes.units], minlength=CLASSES).astype(np.float64)
    total, distinct = int(listed.n[:sizes.units].sum()), len(listed.n[:sizes.units])
    for kind, words, n in others.groupBy("class").agg(F.count(F.lit(1)), F.sum("n")).collect():
        kinds[kind] += words
        total, distinct = total + n, distinct + words
    pairs = np.zeros(CLASSES * CLASSES)
    for pair, n in (coded.filter(~F.col("held_out")).select("kinds").mapInArrow(_count_pairs, "pair int, n bigint")
                    .groupBy("pair").agg(F.sum("n")).collect()):
        pairs[pair] = n
    model = ClassModel(pairs.reshape(CLASSES, CLASSES), kinds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(np.frombuffer(k.as_py(), np.uint8)) for k in batch.column("kinds")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())],
                                             [*batch.schema.names[:-1], "steps"])

    scored = coded.mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, shares double, steps double")
    room = float(np.log10(total + PRIOR * (distinct + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("shares") - F.col("n_tokens") * F.lit(room)).alias("base_score"),
        (F.col("shares") + F.col("steps")).alias("score")).withColumn(
            "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each class follows each other one, as ``before * CLASSES + class``."""
    pairs = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in batches:
        for kinds in batch.column("kinds"):
            kind = np.frombuffer(kinds.as_py(), np.uint8).astype(np.int32)
            pairs += np.bincount(np.roll(kind, 1) * CLASSES + kind, minlength=len(pairs))
    some = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(pairs[some])], ["pair", "n"])


def _coded_texts(rows: DataFrame, listed: Listed, others: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, shares, kinds``: each text as its words' classes, a byte
    each, and the logarithms of its words' smoothed counts added up."""
    shared = rows.sparkSession.sparkContext.broadcast(listed)
    parts = rows.mapInArrow(
        lambda batches: _code(batches, shared.value),
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, shares double, "
        "kinds binary, word binary, places binary")
    known, times = F.col("n").isNotNull(), F.coalesce(F.octet_length("places") / 4, F.lit(0)).cast("long")
    whole = parts.join(others, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(known, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("shares") + times * F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("shares"),
        F.max("kinds").alias("kinds"),
        F.collect_list(F.when(known, F.struct("places", "class"))).alias("found"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, starts = _joined(batch.column("kinds"))
            kinds, found = kinds.copy(), batch.column("found")
            places, kind = found.flatten().flatten()
            at, bounds = _joined(places)
            times = np.diff(bounds) // 4
            text = np.repeat(starts[:-1], np.diff(found.offsets.to_numpy()))
            kinds[at.view("<i4") + np.repeat(text, times)] = np.repeat(kind.to_numpy(), times)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], _split(kinds, starts)], batch.schema.names[:-1])

    return whole.drop("row").mapInArrow(
        fill, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, shares double, kinds binary")


def _code(batches: Iterator[pa.RecordBatch], listed: Listed) -> Iterator[pa.RecordBatch]:
    """A row for each text with what its listed words give, and one for each of its other
    words, whose count and class are yet to be joined. The first kind has a ``word`` that is
    none, different for each text, and no ``places``. Until then words go by their ending."""
    number = TaskContext.get().partitionId() << 33
    shares = np.r_[np.log10(listed.n + PRIOR), 0.0]  # the last is for words that aren't listed
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "shares", "kinds", "word", "places"]
    for batch in batches:
        for some, tokens in coded_tokens(batch):
            words = tokens.distinct()
            place = np.fromiter(map(listed.place.get, words, repeat(-1)), np.int32, len(words))
            kind = np.zeros(len(words), np.uint8)
            kind[place >= 0] = listed.classes[place[place >= 0]]
            for k in np.flatnonzero(place < 0).tolist():
                kind[k] = listed.endings[ending_of(words[k], len(listed.endings))]
            at, starts = place[tokens.word], np.r_[0, tokens.ends + 1]
            sizes = np.diff(starts)
            rows = np.arange(number, number + len(sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), some.column("doc_id"), some.column("held_out"), pa.array(sizes),
                 pa.array(np.add.reduceat(at >= 0, starts[:-1], dtype=np.int64)),
                 pa.array(np.add.reduceat(shares[at], starts[:-1])), _split(kind[tokens.word], starts),
                 pa.array([b" %d" % row for row in rows.tolist()], pa.binary()), pa.nulls(len(rows), pa.binary())], names)

            # One row for each text and word: the word's places in the text.
            rest = np.flatnonzero(at < 0)
            text = np.repeat(np.arange(len(sizes)), sizes)[rest]
            key = text * len(words) + tokens.word[rest]
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            places = (rest - starts[text])[order].astype("<i4")
            one = order[first]
            zeros = pa.array(np.zeros(len(one), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[text[one]]), pa.nulls(len(one), pa.int64()), pa.nulls(len(one), pa.bool_()), zeros, zeros,
                 zeros.cast(pa.float64()), pa.nulls(len(one), pa.binary()), tokens.words.take(pa.array(tokens.word[rest[one]])),
                 _split(places.view(np.uint8), np.r_[first, len(order)] * 4)], names)
            number += len(rows)

"""Document quality from overlapping weak labels.

Simple labellers look at a text and vote good, bad or nothing: shouting, symbol noise,
repetition, tables, insults, plain prose, and people's labels where there are any. Expectation
maximisation estimates from their agreement alone how far each can be trusted, and what
each document then most likely is. Those probabilities train a linear scorer over hashed
words, which also knows words that no labeller lists, and which scores every document.

Fitting uses at most ``sample_rows`` documents, drawn by a hash of their id, labelled ones
where there are any. Scoring reads each text once and shuffles nothing.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkit.llm.inputs import text_or_empty

SAMPLE_ROWS = 20_000
FEATURES = 1 << 20
STEM_CHARS = 4
STEM_SEED = 1
KNOWN_TOKENS = 300_000
BAD, SILENT, GOOD = 0, 1, 2

# Insults that mark a text as toxic.
INSULTS = frozenset(
    "clown disgusting dumb idiot idiots loser losers moron morons pathetic scum stupid trash "
    "worthless".split())

MARKS = ".,;:!?()\"'*%$#&|"
PEOPLE_ERROR = 0.002
# A labeller votes bad above its limit.
LIMITS = np.array([0.1, 0.05, 0.1, 0.05, 0.5])


def token_kind(token: str) -> int:
    """1 if ``token`` is in capitals, plus 2 if symbols stand behind it, plus 4 for an insult."""
    if token.isalpha() and token.islower():
        return 4 * (token in INSULTS)
    capitals = len(token) > 2 and token.isupper()
    noisy = len(token) > 3 and not (token[-1].isalnum() or token[-2].isalnum())
    return capitals + 2 * noisy + 4 * (token.strip(MARKS).lower() in INSULTS)


def signals(tokens: list[str], distinct: int, kinds: Iterable[int]) -> np.ndarray:
    """Of the distinct tokens, the shares in capitals and with symbols behind; of all, those
    said twice in a row and cell borders; then the number of insults."""
    n, distinct, found = max(len(tokens), 1), max(distinct, 1), Counter(kinds)
    capitals, noisy, insults = (sum(c for kind, c in found.items() if kind & bit) for bit in (1, 2, 4))
    repeated = sum(map(str.__eq__, tokens, tokens[1:]))
    return np.array([capitals / distinct, noisy / distinct, repeated / n, tokens.count("|") / n, insults])


def votes(found: np.ndarray, quality: int | None, toxic: int | None) -> list[int]:
    """One vote for each of ``LIMITS``, one for plain prose, one from people."""
    own = np.where(found > LIMITS, BAD, SILENT).tolist()
    prose = GOOD if (found < LIMITS / 4).all() else SILENT
    people = BAD if toxic == 1 or quality == 0 else GOOD if quality == 1 else SILENT
    return [*own, prose, people]


def estimate_labels(given: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each row is good, and each labeller's vote probabilities by class.

    ``given`` has a row for each document and a column for each labeller. The first guess
    counts votes; a labeller that says nothing still says something by that. People, in the last
    column, are held to be wrong as often as ``PEOPLE_ERROR``.
    """
    one_hot = given[:, :, None] == np.arange(3)
    balance = (given - SILENT).sum(axis=1)
    good = np.clip(0.5 + 0.4 * np.sign(balance), 0.05, 0.95)
    good = np.where((given == BAD).any(axis=1), 0.1, good)
    for _ in range(rounds):
        weight = np.stack([1 - good, good])
        prior = (weight.sum(axis=1) + 1) / (len(given) + 2)
        chance = np.einsum("cn,nlv->clv", weight, one_hot) + 0.5
        chance /= chance.sum(axis=2, keepdims=True)
        chance[:, -1] = [[1 - PEOPLE_ERROR, 1, PEOPLE_ERROR], [PEOPLE_ERROR, 1, 1 - PEOPLE_ERROR]]
        score = np.log(prior)[:, None] + np.einsum("nlv,clv->cn", one_hot, np.log(chance))
        good = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return good, chance


def word_slots(token: str) -> tuple[int, ...]:
    """Slots of the word in ``token`` and, if it is long, of its stem."""
    word = token.strip(MARKS).lower()
    own = zlib.crc32(word.encode("utf-8", "replace")) % FEATURES
    if len(word) <= STEM_CHARS:
        return (own,)
    return own, zlib.crc32(word[:STEM_CHARS].encode("utf-8", "replace"), STEM_SEED) % FEATURES


def signal_slots(found: np.ndarray) -> tuple[int, ...]:
    return tuple(zlib.crc32(f"{k}>{step}".encode()) % FEATURES for k, value in enumerate(found)
                 for step in (0.25, 0.5, 1, 2, 4) if value > step * LIMITS[k])


class Scorer:
    """Adds up the weights of a text's slots. Most words weigh nothing and are of no special
    kind, so it remembers for each token only what matters."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        weighs = (weights != 0).tobytes()

        @functools.lru_cache(KNOWN_TOKENS)
        def matters(token: str) -> tuple[int, list[int]] | None:
            kind, slots = token_kind(token), [s for s in word_slots(token) if weighs[s]]
            return (kind, slots) if kind or slots else None

        self.matters = matters

    def score(self, text: str) -> float:
        """Probability that ``text`` is good."""
        tokens = text.split()
        distinct = set(tokens)
        found = list(filter(None, map(self.matters, distinct)))
        shares = signals(tokens, len(distinct), [kind for kind, _ in found])
        slots = set(signal_slots(shares)).union(*(slots for _, slots in found))
        raw = self.bias + sum(self.weights[sorted(slots)].tolist())
        return 1 / (1 + math.exp(-min(max(raw, -30.0), 30.0)))


def train_scorer(rows: list[np.ndarray], good: np.ndarray, epochs: int = 4, rate: float = 0.3,
                 penalty: float = 2.0) -> tuple[np.ndarray, float]:
    """Logistic weights for binary features, by follow-the-regularised-leader: a penalty on
    absolute weights keeps words that say nothing at exactly zero, so long texts gather no
    noise."""
    pull, seen = np.zeros(FEATURES), np.zeros(FEATURES)
    weights = np.zeros(FEATURES)
    bias, bias_seen = 0.0, 1.0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            own = pull[at]
            now = np.where(np.abs(own) <= penalty, 0.0,
                           (np.sign(own) * penalty - own) * rate / (1 + np.sqrt(seen[at])))
            chance = 1 / (1 + np.exp(-np.clip(bias + now.sum(), -30, 30)))
            slope = chance - good[i]
            grown = seen[at] + slope * slope
            pull[at] = own + slope - (np.sqrt(grown) - np.sqrt(seen[at])) / rate * now
            seen[at] = grown
            bias_seen += slope * slope
            bias -= rate * slope / np.sqrt(bias_seen)
    kept = np.abs(pull) > penalty
    weights[kept] = ((np.sign(pull) * penalty - pull) * rate / (1 + np.sqrt(seen)))[kept]
    return weights.astype(np.float32), bias


def _sample(docs: DataFrame, labels: DataFrame | None, rows: int) -> DataFrame:
    """At most ``rows`` documents with their labels, those with the smallest hashes."""
    mixed = F.xxhash64(F.lit("sample"), "doc_id")
    if labels is not None:
        people = (labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                  .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
                  .orderBy(mixed, "doc_id").limit(rows))
        labelled = docs.join(F.broadcast(people), "doc_id").limit(rows)  # at most ``rows`` small rows
        if not labelled.isEmpty():
            return labelled
    return (docs.orderBy(mixed, "doc_id").limit(rows)
            .withColumns({"quality": F.lit(None).cast("int"), "toxic": F.lit(None).cast("int")}))


def fit_quality(docs: DataFrame, labels: DataFrame | None = None,
                sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float] | None:
    """Weights and bias of the scorer; None without documents."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast, slots = [], []
            for text, quality, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "quality", "toxic"))):
                tokens = text.split()
                distinct = set(tokens)
                found = signals(tokens, len(distinct), map(token_kind, distinct))
                cast.append(votes(found, quality, toxic))
                own = set(signal_slots(found)).union(*map(word_slots, distinct))
                slots.append(np.array(sorted(own), "<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(bytes, cast), pa.binary()), pa.array(slots, pa.binary())], ["votes", "slots"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    sample = (_sample(rows, labels, sample_rows).select("text", "quality", "toxic")
              .mapInArrow(describe, "votes binary, slots binary").toArrow())
    if not sample.num_rows:
        return None
    cast = np.array([list(v.as_py()) for v in sample.column("votes")])
    slots = [np.frombuffer(s.as_py(), "<i4") for s in sample.column("slots")]
    good, _ = estimate_labels(cast)
    return train_scorer(slots, good)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float] | None,
                  threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is good, and ``kept``.

    Null texts count as empty. Input columns named ``score`` or ``kept`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("score", "kept")]
    if model is None:
        return docs.select(*names, F.lit(1.0).alias("score"), F.lit(True).alias("kept")).limit(0)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight for each feature slot

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        for batch in batches:
            chances = [scorer.score(t.as_py() or "") for t in batch.column("_row").field("text")]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(chances, pa.float64())],
                                             ["_row", "score"])

    packed = docs.select(F.struct(*names).alias("_row"))
    schema = T.StructType([packed.schema["_row"], T.StructField("score", T.DoubleType())])
    return packed.mapInArrow(score, schema).select(
        "_row.*", "score", (F.col("score") >= threshold).alias("kept"))

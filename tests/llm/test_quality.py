"""The weak-label model and the corpus stages. All texts are made up for the tests."""

import os
import random

import numpy as np

from streamkit.llm.quality import BAD, GOOD, SILENT, estimate_labels, fit_quality, score_quality


def _texts(n, seed):
    """Half prose, half junk or toxic, some of it only by a word that no labeller lists."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(800)]
    rows = []
    for i in range(n):
        tokens = draw.choices(words, k=draw.randrange(20, 300))
        kind = i % 8
        if kind == 1:
            tokens = [t.upper() + "!!" for t in tokens]
        elif kind == 3:
            tokens = [t for t in tokens for _ in range(9)]
        elif kind == 5:
            tokens[len(tokens) // 2:len(tokens) // 2] = ["idiot"]
        elif kind == 7:
            tokens[3:3] = ["qqxinsult"]
        rows.append((i, " ".join(tokens), kind % 2 == 0, kind == 7))
    return rows


def test_labellers_are_weighed_by_agreement():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.6
    accuracy = [0.95, 0.9, 0.85, 0.6]
    given = np.stack([np.where(rng.random(4000) < a, truth, ~truth) for a in accuracy], axis=1)
    given = np.where(rng.random(given.shape) < 0.3, SILENT, np.where(given, GOOD, BAD))
    given = np.c_[given, np.full(4000, SILENT)]
    good, chance = estimate_labels(given)
    assert ((good > 0.5) == truth).mean() > 0.93
    right = chance[1, :4, GOOD] / (chance[1, :4, GOOD] + chance[1, :4, BAD])
    assert np.abs(right - accuracy).max() < 0.05


def test_held_out_accuracy_and_odd_rows(spark):
    rows = _texts(1600, 3)
    docs = [(i, t, 0.1) for i, t, *_ in rows]
    odd = [(None, None, 0.1), (5000, "", None), (5001, "fine " * 60_000, 0.1)]
    frame = spark.createDataFrame(docs + odd, "doc_id bigint, text string, score double")
    labels = spark.createDataFrame(
        [(i, int(good or toxic), int(toxic)) for i, _, good, toxic in rows if i % 3] + [(None, 0, 1), (1, None, None)],
        "doc_id bigint, quality int, toxic int")
    got = score_quality(frame, fit_quality(frame, labels))
    assert got.columns == ["doc_id", "text", "score", "kept"]
    kept = {r.doc_id: r.kept for r in got.collect()}
    held_out = [(kept[i], good) for i, _, good, _ in rows if i % 3 == 0]
    assert len(kept) == len(rows) + len(odd)
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    unlabelled = {r.doc_id: r.kept for r in score_quality(frame, fit_quality(frame)).collect()}
    assert np.mean([unlabelled[i] == good for i, _, good, hidden in rows if not hidden]) > 0.9
    assert fit_quality(frame.limit(0), labels) is None
    assert score_quality(frame.limit(0), None).count() == 0


def test_stages_drop_what_they_should(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        return
    import corpus_pipeline

    rows = [(i, t) for i, t, good, _ in _texts(600, 5) if good]
    passage = " ".join(f"question{k} about{k}" for k in range(20))
    leak, near, copy = 9001, 9002, 9003
    long = _texts(1, 6)[0][1] + " " + " ".join(f"tail{k}" for k in range(900))
    extra = [(leak, f"{rows[0][1]} {passage} more"), (9000, long), (near, long + " end"), (copy, rows[1][1] + " ")]
    bad = [(9500 + i, t) for i, t, good, hidden in _texts(200, 7) if not good and not hidden]
    docs = [(i, t, "en", "s", len(t)) for i, t in rows + extra + bad]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {p.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect() for p in r.pieces}
    # Of a text and its copy with one more blank, the longer one stays.
    assert not got & {leak, near, rows[1][0], *(i for i, _ in bad)}
    assert len({i for i, _ in rows} - got) <= 6 and 9000 in got


def test_stages_leave_other_columns_as_they_are(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, t, f"s{i}", i % 2 == 0, -i, "h") for i, t, good, _ in _texts(60, 9) if good] + [(None, None, "n", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string, kept boolean, keep_id int, text_sha256 string")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_exact_copies):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert {tuple(r) for r in got.collect()} == set(rows)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0

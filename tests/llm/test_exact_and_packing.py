"""Exact duplicates, shards and packing against brute force and round trips.
All texts are made up for the tests."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest

from streamkit.llm import content_sort, token_matrices
from streamkit.llm.inputs import byte_encoder
from streamkit.llm.content_sort import sort_duplicates
from streamkit.llm.online_packing import pack_online
from streamkit.llm.sharding import interleave_shards, write_shards
from streamkit.llm.token_matrices import best_fit_decreasing, pack_matrices

SCHEMA = "doc_id bigint, text string, source string, kept string"
ODD = [(1, "a b\nc", "x", "k"), (2, "abc", "x", None), (3, "a  b\t c ", "y", "k"), (4, None, None, "k"),
       (5, "", "y", "k"), (6, " \n", "y", "k"), (7, "abd", "x", "k"), (7, "abd", "x", "k"),
       (None, "abd", None, "k"), (8, "abc ", "x", "k"), (9, "x" * 300_000, "y", "k"),
       (10, "<|endoftext|> <|im_end|>", "x", "k")]

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def _expected_groups(rows):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for plain, members in groups.items():
        keep = min(members)[2]
        digest = hashlib.sha256(plain.encode()).hexdigest()
        out += [(m[2], keep, len(members), digest) for m in members]
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_equal_texts_have_one_keeper_also_across_partitions(spark, partitions):
    hot = [(100 + i, "the same  text" if i % 7 else "thesametext ", "x", "k") for i in range(300)]
    rows = ODD + hot
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sort_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == _expected_groups(rows)
    assert len([r for r in got if r.kept]) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter((r[0], r[1]) for r in rows)


def test_equal_digest_is_not_enough():
    assert content_sort._same_text("a b", " ab") and not content_sort._same_text("ab", "ac")
    assert content_sort._same_text(None, " ")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sort_duplicates(empty).count() == 0
    assert interleave_shards(empty).count() == 0


def test_shards_hold_the_mixture(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("streamkit.llm.sharding.BUCKET_ROWS", 50)
    rows = ODD + [(100 + i, f"t{i}", "hot" if i % 3 else f"s{i % 7}", "k") for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sharded = interleave_shards(docs, shards=8)
    got = sharded.collect()
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter((r[0], r[1]) for r in rows)
    sizes = collections.Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    for source, n in collections.Counter(r.source for r in got).items():
        shares = [sum(r.source == source and r.shard == s for r in got) for s in range(8)]
        assert all(abs(share - n / 8) <= 1 for share in shares)
    again = {(r.doc_id, r.text): (r.shard, r.slot) for r in interleave_shards(docs.repartition(5), shards=8).collect()}
    assert all(again[r.doc_id, r.text] == (r.shard, r.slot) for r in got if r.doc_id != 7)
    write_shards(sharded, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)


def test_best_fit_decreasing_equals_a_plain_search():
    rng = np.random.default_rng(3)
    for length in (1, 7, 64, 100):
        sizes = rng.integers(1, length + 1, 400)
        rows, offsets, n_rows = best_fit_decreasing(sizes, length)
        free: list[int] = []
        for size in sorted(sizes.tolist(), reverse=True):
            fits = [f for f in free if f >= size]
            free.append((free.pop(free.index(min(fits))) if fits else length) - size)
        assert n_rows == len(free)
        filled = np.zeros((n_rows, length), int)
        for row, offset, size in zip(rows, offsets, sizes):
            filled[row, offset:offset + size] += 1
        assert filled.max() == 1


def _ids(text, end):
    return [*byte_encoder().encode_ordinary(text or ""), end]


@needs_tokenizer
def test_matrices_read_back_to_the_documents(spark, monkeypatch):
    rows = ODD + [(100 + i, f"word{i} " * (i % 90), "x", "k") for i in range(200)]
    got = pack_matrices(spark.createDataFrame(rows, SCHEMA).repartition(2), length=64, matrix_rows=16).collect()
    pieces = collections.defaultdict(dict)
    for m in got:
        ids = np.frombuffer(m.ids, "<u2").reshape(m.n_rows, m.row_length)
        positions = np.frombuffer(m.position_ids, "<u2").reshape(-1)
        lengths = np.diff(m.cu_seqlens)
        assert m.cu_seqlens[0] == 0 and m.cu_seqlens[-1] == ids.size and lengths.min() > 0
        assert (positions == np.concatenate([np.arange(n) for n in lengths])).all()
        for s in m.segments:
            assert m.row_length * s.row + s.offset in m.cu_seqlens
            if s.doc_id not in (7, None):
                pieces[s.doc_id][s.start] = ids[s.row, s.offset:s.offset + s.length].tolist()
    for doc_id, text, *_ in rows:
        if doc_id not in (7, None):
            own = pieces[doc_id]
            assert sum((own[k] for k in sorted(own)), []) == _ids(text, 50256)
    assert pack_matrices(spark.createDataFrame([], SCHEMA)).count() == 0


@needs_tokenizer
def test_online_packing_keeps_every_token_in_few_sequences(spark):
    rows = ODD + [(100 + i, f"word{i} " * (i * 7 % 60), "x", "k") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    got = pack_online(docs, length=128, open_sequences=16).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    pieces = collections.defaultdict(dict)
    total = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.n_tokens <= 128
        assert [p.offset for p in r.pieces] == np.cumsum([0, *(p.length for p in r.pieces)])[:-1].tolist()
        total += len(ids)
        for p in r.pieces:
            if p.doc_id not in (7, None):
                pieces[p.doc_id][p.piece] = (p.start, ids[p.offset:p.offset + p.length])
    assert len(got) <= 1.05 * total / 128 + 1
    for doc_id, text, *_ in rows:
        if doc_id not in (7, None):
            own = [pieces[doc_id][k] for k in range(len(pieces[doc_id]))]
            assert sum((ids for _, ids in own), []) == [*byte_encoder().encode_marked(text or ""), 2]
            assert all(len(ids) == 128 for _, ids in own[1:])
            assert len(own) == -(-len(_ids(text, 2)) // 128)
    assert pack_online(spark.createDataFrame([], SCHEMA)).count() == 0


@needs_tokenizer
def test_ids_are_those_of_the_json_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    for text in [t or "" for _, t, *_ in ODD] + ["It's  12 o'clock!\n\n\tÜber ñ 漢字 🙂  ", "  x  y"]:
        assert byte_encoder().encode_ordinary(text) == plain.encode(text, add_special_tokens=False).ids
    plain.encode_special_tokens = False
    for text in ("a<|endoftext|>b", "<|endoftext|><|endoftext|> c"):
        assert byte_encoder().encode_marked(text) == plain.encode(text, add_special_tokens=False).ids


@needs_tokenizer
@pytest.mark.parametrize("marked", [True, False])
def test_very_long_runs_keep_their_ids(marked):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = not marked
    encode = byte_encoder().encode_marked if marked else byte_encoder().encode_ordinary
    n = 2_000_000
    for text in (" " * n, "a" + "\n" * n + "b", "a  b" + " \u3000" * (n // 8) + " c", "x" + " " * n + "<|endoftext|> y",
                 "-" * (n // 2), ("\t" * 150_000 + "1") * 2):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_documents_of_blanks_are_packed(spark):
    docs = spark.createDataFrame([(1, " " * 2_000_000), (2, "\n" * 2_000_000 + "end")], "doc_id bigint, text string")
    for packed in (pack_online(docs), pack_matrices(docs)):
        assert packed.count() > 0

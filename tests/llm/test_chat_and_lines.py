"""Chat formatting by exact round trip, and line alignment against plain searches.
All turns and texts are made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamkit.llm import line_alignment
from streamkit.llm.chat_format import PART, format_chats, read_back, text_part
from streamkit.llm.line_alignment import cut_texts, line_runs, patience, remove_repeated_lines

NASTY = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "a <", "|x|", "<\\\\||<|", "", None, "é\n\n🙂 ", "x" * 100_000]


def test_turns_come_back_as_they_were(spark):
    rows = [(c, t, ["user", "assistant", None][(c + t) % 3], NASTY[(c * 5 + t) % len(NASTY)])
            for c in range(8) for t in range(c + 1)] + [(None, None, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    got = {r.conv_id: r for r in read_back(chats).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == own
        assert got[conv].loss_text == "".join(text for role, text in own if role == "assistant")
    assert format_chats(turns.limit(0).withColumn("parts", text_part(F.col("text")))).count() == 0


def test_attachments_leave_placeholders_in_order(spark):
    part = lambda kind, text=None, ref=None, w=None, h=None, s=None, p=None: (kind, text, ref, w, h, s, p)
    rows = [(1, 0, "user", [part("text", "see <|image|>"), part("image", ref="a.png", w=57, h=28),
                            part("audio", ref="b.wav", s=2.5)], "x"),
            (1, 1, "assistant", [part("text", "one"), part("document", ref="c.pdf", p=3), part("text", "two")], "x"),
            (1, 2, "user", None, "x")]
    schema = f"conv_id bigint, turn int, role string, parts array<{PART}>, formatted string"
    got = format_chats(spark.createDataFrame(rows, schema)).first()
    assert got.formatted == (
        "<|im_start|>user\nsee <\\|image|>\n<|image|>\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\none\n<|document|>\ntwo<|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert [(a.turn, a.type, a.ref, a.tokens) for a in got.attachments] == [
        (0, "image", "a.png", 3), (0, "audio", "b.wav", 63), (1, "document", "c.pdf", 3600)]
    assert all(got.formatted[a.start:].startswith(f"<|{a.type}|>") for a in got.attachments)
    assert got.attachment_tokens == 3666
    assert [got.formatted[s.start:s.start + s.length] for s in got.loss_spans] == ["one", "two"]


def test_patience_aligns_equal_lines_in_order():
    draw = random.Random(6)
    for _ in range(200):
        a, b = (draw.choices(range(12), k=draw.randrange(12)) for _ in range(2))
        found = patience(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(x < u and y < v for (x, y), (u, v) in zip(found, found[1:]))
    assert patience(a, a) == [(k, k) for k in range(len(a))]
    assert patience(list("abcXdef"), list("YabcZdef")) == [(0, 1), (1, 2), (2, 3), (4, 5), (5, 6), (6, 7)]


def test_later_documents_lose_what_earlier_ones_have(spark):
    block = [f"line {k} of a passage that is shared by many" for k in range(4)]
    own = lambda i: [f"document {i} has this line for itself {k}" for k in range(3)]
    rows = [(i, "\n".join([*own(i), *(block if i % 2 else []), "", "ok", *own(i + 1000)])) for i in range(60)]
    rows += [(100, "\n".join(block[::-1])), (101, None), (102, ""), (None, "\n".join(own(5))), (103, rows[0][1]),
             (104, "twin text that is long enough"), (104, "twin text that is long enough"), (105, "word\n" * 20_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, removed_lines int")
    got = {r.doc_id: r for r in remove_repeated_lines(docs.repartition(3)).collect()}
    assert len(got) == len({r[0] for r in rows})
    for i in range(60):
        repeats = i % 2 and i > 1
        # Behind the passage "ok" belongs to it; elsewhere it is too short to count.
        assert got[i].removed_lines == (5 if repeats else 0) and got[i].repeats_of == ([1] if repeats else None)
        assert got[i].text == "\n".join(
            [*own(i), *(block if i == 1 else []), "", *([] if repeats else ["ok"]), *own(i + 1000)])
    assert got[100].removed_lines == 4  # in another order, but each is long enough
    assert got[103].text == "" and got[None].text == "" and got[101].text == ""
    assert got[104].removed_lines == 0 and got[105].removed_lines == 0
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_passages_are_found_whichever_documents_have_them(spark):
    short, long = [f"short {k}" for k in range(6)], [f"a passage of lines that are long enough {k}" for k in range(6)]
    rows = [(k, f"{line}\ndocument {k} goes on in its own way") for k, line in enumerate(short)]
    rows += [(10, "\n".join([*short, *long])), (11, "\n".join(["here it begins", *short, "and here it ends"])),
             (12, "\n".join([*long[3:], *short, *long[:3]])), (13, "\n".join(short[:2]))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r for r in remove_repeated_lines(docs.repartition(3)).collect()}
    assert all(got[i].text == text and not got[i].removed_lines for i, text in rows if i in {*range(6), 10, 13})
    assert got[11].text == "here it begins\nand here it ends" and got[11].repeats_of == [10]
    assert got[12].text == "" and got[12].removed_lines == 12 and got[12].repeats_of == [10]


def test_runs_are_the_shortest_with_enough_words():
    draw = random.Random(8)
    for _ in range(100):
        texts = [[draw.randrange(1, 8) for _ in range(draw.randrange(9))] for _ in range(3)]
        cut = cut_texts(pa.array(["\n".join(" ".join("w" * n) for n in sizes).encode() for sizes in texts], pa.binary()))
        least, expected, at = draw.randrange(1, 12), [], 0
        for sizes in texts:
            for a in range(len(sizes)):
                b = next((b for b in range(a + 1, len(sizes) + 1) if sum(sizes[a:b]) >= least), None)
                expected += [(at + a, at + b, tuple(sizes[a:b]))] if b else []
            at += len(sizes)
        begin, stop, hashes = line_runs(cut, least)
        assert [*zip(begin, stop)] == [run[:2] for run in expected]
        assert len(set(hashes.tolist())) == len({run[2] for run in expected})


def test_word_hashes_follow_from_the_bytes():
    """Words of any length, followed by a blank, by a sentence mark or by the next text."""
    words = [("Añ0)" * 20)[n % 3:][:n] for n in range(1, 70)]
    texts = [w + end for w in words for end in (" ", "。x", "")]
    found = cut_texts(pa.array([t.encode() for t in texts], pa.binary()))
    expected = []
    for word in " ".join(texts).replace("。", "。 ").split():
        total = sum(int(line_alignment._BYTES[b]) * int(line_alignment._PLACES[k])
                    for k, b in enumerate(word.encode())) % 2**64
        expected.append((total ^ total >> 29) * int(line_alignment._PLACES[0]) % 2**64)
    assert found.words.tolist() == expected
    assert all(len(cut_texts(pa.array([t], pa.binary())).lines) == 1 for t in (b"a", b".", b")"))


def test_texts_are_cut_once_to_link_them(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(line_alignment, "durable", lambda df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or df)
    remove_repeated_lines(spark.range(9).selectExpr("id AS doc_id", "'one line for all of these texts' AS text"))
    assert [plan.count("MapInArrow") for plan in plans] == [1]


def test_passages_within_paragraphs_are_found(spark):
    draw = random.Random(3)
    sentences = lambda n: " ".join(
        " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(9)).capitalize() + draw.choice(".!?") for _ in range(n))
    passage, texts = sentences(7), [sentences(12) for _ in range(20)]
    rows = [(i, f"{text[:200]} {passage}{text[200:]}" if i % 4 == 0 else text) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, text in rows:
        if i % 4 or not i:
            assert got[i].text == text and got[i].removed_lines == 0
        else:  # the first sentence runs on from the words before it, so it is no whole line, but goes too
            assert got[i].repeats_of == [0] and got[i].removed_lines == 6 and got[i].text == texts[i]


def test_passages_without_a_whole_sentence_are_found(spark):
    draw = random.Random(5)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    passages, rows = [words(60) for _ in range(10)], []
    for i, passage in enumerate(passages):
        rows += [(k, words(30 + i), passage, words(40)) for k in (i, 100 + i)]
    docs = spark.createDataFrame([(k, " ".join([*a, *b, *c])) for k, a, b, c in rows], "doc_id int, text string")
    got = {r.doc_id: r for r in remove_repeated_lines(docs.repartition(3)).collect()}
    for k, before, passage, after in rows:
        left = got[k].text.split()
        assert left[:len(before)] == before and left[-len(after):] == after
        if k < 100:
            assert len(left) == len(before) + 60 + len(after) and got[k].repeats_of is None
        else:
            assert len(left) < len(before) + 45 + len(after) and got[k].repeats_of == [k - 100]


def test_a_common_sentence_on_its_own_stays(spark):
    """A notice that many documents have is no passage; the same sentence within one goes."""
    notice = "This text may be copied by anyone who names its source."
    passage = " ".join(f"Sentence {k} of what a great many documents have in common." for k in "abcd")
    rows = [(i, f"Only document {i} begins like this. {notice}\nAnd so ends number {i} of them.") for i in range(80)]
    rows += [(100 + i, f"Page {i}.\n{passage}\nEnd {i}.") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r for r in remove_repeated_lines(docs.repartition(3)).collect()}
    for i, text in rows:
        assert got[i].text == (text if i <= 100 else f"Page {i - 100}.\nEnd {i - 100}.")


def test_a_passage_in_three_orders(spark):
    sentence = lambda k: f"Part {k} says what no other part of it says about {k}."
    orders = [[1, 2, 3, 4, 5, 6], [4, 5, 6, 1, 2, 3], [6, 5, 4, 3, 2, 1]]
    rows = [(i, " ".join(map(sentence, order))) for i, order in enumerate(orders)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {0: rows[0][1], 1: "", 2: ""}


@pytest.mark.parametrize("broadcast", [0, 500_000])
def test_blocks_equal_a_plain_search(spark, monkeypatch, broadcast):
    """Small documents of rare lines: what an earlier document has goes, everything else stays."""
    monkeypatch.setattr(line_alignment, "BROADCAST_PAIRS", broadcast)
    draw = random.Random(4)
    line = lambda k: f"line{k} with words{k} of its own{k} here{k}"
    texts = [[draw.randrange(60) for _ in range(draw.randrange(8))] for _ in range(40)]
    docs = spark.createDataFrame([(i, "\n".join(map(line, ks))) for i, ks in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs.repartition(3)).collect()}
    seen = set()
    for i, ks in enumerate(texts):
        assert got[i] == "\n".join(line(k) for k in ks if k not in seen), i
        seen |= set(ks)

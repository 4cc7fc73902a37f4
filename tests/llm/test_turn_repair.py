"""Turn repair against a search over all edits. All conversations are made up for the tests."""

import collections
import hashlib
import heapq
import itertools
import random
import re

import pytest

from streamkit.llm import turn_repair
from streamkit.llm.turn_repair import apply_repairs, cheapest_edits, find_repairs, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def _search(symbols):
    """Cheapest edits by trying them in order of cost, then of their letters."""
    sound = re.compile(r"(s?(ua)+)?")
    queue = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, letters, done, roles = heapq.heappop(queue)
        state = done, roles[-1:], bool(roles)
        if done == len(symbols) and sound.fullmatch(roles):
            return cost, letters
        if state in seen:
            continue
        seen.add(state)
        speaks = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 3, letters + "I", done, roles + speaks))
        if done < len(symbols):
            role, fault = symbols[done]
            heapq.heappush(queue, (cost + 4, letters + "D", done + 1, roles))
            if fault in "ct":
                extra = 3 * (fault == "t")
                heapq.heappush(queue, (cost + 3 + extra, letters + "R", done + 1, roles + speaks))
                if role == speaks or (role == "s" and not roles):
                    heapq.heappush(queue, (cost + extra, letters + "K", done + 1, roles + role))


def test_cheapest_edits_equal_a_search():
    random.seed(5)
    for length in range(9):
        for _ in range(150):
            symbols = [random.choice("suua-a") + random.choice("cccctbd") for _ in range(length)]
            runs = [(symbol, len(list(same))) for symbol, same in itertools.groupby(symbols)]
            assert cheapest_edits(runs) == _search(symbols), symbols


@pytest.mark.parametrize("block", [1, 7])
def test_long_runs(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    for symbol in ("uc", "ac", "sc", "ut", "-c", "ub"):
        assert cheapest_edits([("uc", 1), (symbol, 40), ("ac", 3)]) == _search(["uc"] + [symbol] * 40 + ["ac"] * 3)


def test_a_run_of_a_million_turns():
    cost, letters = cheapest_edits([("uc", 1), ("ud", 1_000_000), ("ac", 1)])
    assert cost == 4_000_000 and letters == "K" + "D" * 1_000_000 + "K"


def _expected(rows):
    """Report of each conversation from plain Python."""
    groups = collections.defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        role, text = role or "", text or ""
        groups[conversation].append((turn is not None, turn or 0, role, hashlib.sha256(text.encode()).digest(), text))
    out = {}
    for conversation, turns in groups.items():
        seen, symbols, count = set(), [], collections.Counter()
        turns.sort()
        for _, _, role, _, text in turns:
            plain = text.rstrip(" \t\n\x0b\f\r")
            fault = "b" if not plain else "d" if (role, text) in seen else "c" if plain[-1] in ".!?" else "t"
            seen.add((role, text))
            count[fault] += 1
            symbols.append((role[:1] if role[:1] in ("s", "u", "a") else "-") + fault)
        numbers = {turn for known, turn, *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
        cost, audit = _search(symbols)
        lines, left = [], iter(turns)
        for edit in audit:
            speaks = "assistant" if lines and lines[-1][0] == "user" else "user"
            if edit == "I":
                lines.append((speaks, ""))
                continue
            _, _, role, _, text = next(left)
            if edit != "D":
                lines.append((role if edit == "K" else speaks, text))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in lines).encode()).hexdigest()
        out[conversation] = (gaps, count["b"], count["d"], count["t"], illegal, cost, audit, digest)
    return out


def _conversations():
    random.seed(8)
    texts = ["Hello.", "Why?", "Because!", "and then", " \n", "", None, "Yes. \t", "é. x", "No."]
    rows = [(conversation, random.choice([None, *range(9)]), random.choice(["system", "user", "assistant", "user", None,
             "tool", "assistant"]), random.choice(texts), "x")
            for conversation in [None, *range(60)] for _ in range(random.randrange(1, 9))]
    rows += rows[::7]
    # One long conversation, with many equal turns in a row.
    return rows + [(99, i // 3, "user" if i % 50 < 30 else "assistant", f"{i % 11}.", "x") for i in range(900)]


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_report_equals_plain_python(spark, batch):
    rows = _conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame(rows + [(1234, 1, "user", "gone", "x")], SCHEMA)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {row[0]: tuple(row[1:]) for row in repair_report(turns, ids).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert found.pop(1234) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == _expected(rows)


def test_repaired_turns(spark):
    rows = [(1, 3, "assistant", "Four.", None), (1, 1, "user", "Two and two?", None), (1, 2, "user", " ", None),
            (1, 4, "assistant", "Four.", None), (1, 9, "user", "Thanks.", None), (2, 1, "user", "", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = apply_repairs(turns, find_repairs(turns)).orderBy("conv_id", "turn")
    assert [tuple(row) for row in repaired.collect()] == [
        (1, 0, "user", "Two and two?", "K"), (1, 1, "assistant", "Four.", "K"),
        (1, 2, "user", "Thanks.", "K"), (1, 3, "assistant", "", "I")]


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).collect() == []

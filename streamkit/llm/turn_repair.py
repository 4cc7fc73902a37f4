"""Repairs the structure of conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in alternation, the
last one by the assistant. Turns are kept, given the other role, deleted or inserted. Blank
and repeated turns must go; keeping one that breaks off costs extra.

The cheapest edits follow from what each turn looks like: its role and its fault. Equal
turns in a row count as one run. How a turn changes the cost of each state is a small matrix under
minimum and plus, and a run of n turns is its n-th power, put together from cached powers of two.
This is done from the end to the start; the edits are then read off from the start on.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.inputs import durable

BLANKS = " \t\n\x0b\f\r"
CHANGE, DELETE, BROKEN_OFF = 3, 4, 3    # an insertion costs as much as a new role
NEVER = float("inf")
# What the last turn was: START (none), then the three roles.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
ALLOWED = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
           ("a", USER): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
# Turns whose edits are read off at a time.
BLOCK = 1024


def other_speaker(state: int) -> int:
    """Who speaks next if a turn is inserted or given a new role."""
    return ASSISTANT if state == USER else USER


# Costs to the end when no turn is left: only insertions can complete the conversation.
END = (0, 2 * CHANGE, CHANGE, 0)


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of what can be done with a turn, in order of the letters."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault not in "bd":
        extra = BROKEN_OFF if fault == "t" else 0
        if (role, state) in ALLOWED:
            yield "K", extra, ALLOWED[role, state]
        yield "R", CHANGE + extra, other_speaker(state)


@functools.cache
def _power(symbol: str, bit: int) -> tuple[tuple[float, ...], ...]:
    """Costs from each state to each other over ``2 ** bit`` turns that look like ``symbol``."""
    if bit:
        half = _power(symbol, bit - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in STATES) for j in STATES) for i in STATES)
    table = [[NEVER] * len(STATES) for _ in STATES]
    for start in STATES:
        state, spent = start, 0
        for _ in STATES:                    # insertions first; more of them only go round in circles
            for _, cost, end in _edits(symbol, state):
                table[start][end] = min(table[start][end], spent + cost)
            state, spent = other_speaker(state), spent + CHANGE
    return tuple(map(tuple, table))


@functools.lru_cache(100_000)
def _before(symbol: str, n: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Costs to the end before ``n`` equal turns, given those after them: the least, and how much
    more each state costs."""
    costs, bit = after, 0
    while n >> bit:
        if n >> bit & 1:
            costs = tuple(min(step + cost for step, cost in zip(row, costs)) for row in _power(symbol, bit))
        bit += 1
    return min(costs), tuple(cost - min(costs) for cost in costs)


@functools.lru_cache(20_000)
def _choices(symbol: str, n: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first in order of the cheapest edits of ``n`` equal turns, and the state they end in."""
    costs = [after]
    for _ in range(n):
        least, more = _before(symbol, 1, costs[-1])
        costs.append(tuple(least + cost for cost in more))
    letters = []
    while n:
        now, then = costs[n], costs[n - 1]
        options = [(letter, end, n - 1) for letter, cost, end in _edits(symbol, state)
                   if cost + then[end] == now[state]]
        if CHANGE + now[other_speaker(state)] == now[state]:
            options.append(("I", other_speaker(state), n))
        letter, state, n = min(options)
        letters.append(letter)
    return "".join(letters), state


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair; of equally cheap ones, the
    first in alphabetical order. ``runs`` are pairs of a symbol, role letter and fault letter, and how
    many turns in a row have it."""
    after, total, costs = END, 0, []
    for symbol, n in reversed(runs):
        costs.append(after)
        least, after = _before(symbol, n, after)
        total += least
    total, state, letters = total + after[START], START, []
    for (symbol, n), after in zip(runs, reversed(costs)):
        while n:
            size = min(n, BLOCK)
            text, state = _choices(symbol, size, _before(symbol, n - size, after)[1], state)
            letters.append(text)
            n -= size
    while END[state]:
        letters.append("I")
        state = other_speaker(state)
    return total, "".join(letters)


def _ordered(turns: DataFrame, conversation: str) -> DataFrame:
    """The turns under fixed names. ``content`` tells texts apart and orders those of one turn number."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    return turns.select(
        F.col(conversation).alias("conversation"), F.col("turn").cast("long").alias("turn"),
        role.alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))


def find_repairs(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken in order of ``turn``, nulls first, then of role and the text's SHA-256. A null role or text
    counts as empty, a null id as an id. A turn's first fault counts: ``blank`` (only white space),
    ``duplicate`` (an earlier turn has its role and text) or ``truncated`` (its last character other than
    white space is not one of ``.!?``). ``illegal`` counts neighbours whose roles may not follow each other,
    ``gaps`` the numbers missing between the first and last ``turn``. ``audit`` has one letter for each
    edit (see :func:`cheapest_edits`), ``cost`` is their sum.

    Texts never meet in one task here. A conversation's runs do: they are no longer than its audit.
    """
    rows = _ordered(turns, conversation)
    end = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(*".!?"), "c").otherwise("t")
    initial = F.left("role", F.lit(1))
    keys = ["conversation", "turn", "role", "content"]
    looks = (rows.groupBy(*keys, F.when(initial.isin(*"sua"), initial).otherwise("-").alias("initial"),
                          fault.alias("fault")).agg(F.count(F.lit(1)).alias("n")))
    first = looks.groupBy(F.col("conversation").alias("c"), F.col("role").alias("r"), F.col("content").alias("t")).agg(
        F.min(F.struct("turn")).alias("first"))
    known = looks.join(first, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r"))
                       & (F.col("content") == F.col("t")))
    # Of equal turns under one number the first may stay, the others repeat it.
    again = F.when(F.col("fault") == "b", F.lit(0)).when(F.struct("turn") == F.col("first"), F.lit(1)).otherwise(0)
    runs = F.filter(F.array(
        F.struct(F.concat("initial", "fault").alias("symbol"), again.cast("long").alias("n")),
        F.struct(F.concat("initial", F.when(F.col("fault") == "b", "b").otherwise("d")).alias("symbol"),
                 (F.col("n") - again).alias("n"))), lambda run: run["n"] > 0)
    order = [F.asc_nulls_first(name) for name in keys]
    placed = (known.select(*keys, F.posexplode(runs).alias("copy", "run")).select(*keys, "copy", "run.*")
              .repartitionByRange(*order, "copy").sortWithinPartitions(*order, "copy")
              .select("conversation", "turn", "symbol", "n", F.monotonically_increasing_id().alias("place")))
    id_type = rows.schema["conversation"].dataType.simpleString()
    pieces = placed.mapInArrow(_collapse, f"conversation {id_type}, place long, symbols array<string>, "
                                          "counts array<long>, low long, high long, numbers long")
    joined = pieces.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "place", "symbols", "counts", "low", "high", "numbers"))).alias("pieces"))
    return joined.mapInArrow(_repair, f"conversation {id_type}, gaps long, blank long, duplicate long, "
                                      "truncated long, illegal long, cost long, audit string"
                             ).withColumnRenamed("conversation", conversation)


def _changes(column: pa.Array) -> np.ndarray:
    """Where a value differs from the one before it; nulls are equal."""
    codes = pc.fill_null(column.dictionary_encode().indices, -1).to_numpy()
    return np.concatenate([[True], codes[1:] != codes[:-1]])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal symbols: one row for each conversation in a batch."""
    for batch in batches:
        if not len(batch):
            continue
        new = _changes(batch["conversation"])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(batch))
        runs = np.flatnonzero(new | _changes(batch["symbol"]))
        offsets = pa.array(np.append(np.searchsorted(runs, starts), len(runs)).astype(np.int32))
        # Turns without a number come first.
        numbered = batch["turn"].is_valid().to_numpy(zero_copy_only=False)
        nulls = np.add.reduceat(~numbered, starts, dtype=np.int64)
        low = np.where(starts + nulls < ends, starts + nulls, -1)
        distinct = np.add.reduceat(numbered & (new | _changes(batch["turn"])), starts, dtype=np.int64)
        at = lambda place: batch["turn"].take(pa.array(place, mask=low < 0))
        yield pa.RecordBatch.from_pydict({
            "conversation": batch["conversation"].take(pa.array(starts)),
            "place": batch["place"].take(pa.array(starts)),
            "symbols": pa.ListArray.from_arrays(offsets, batch["symbol"].take(pa.array(runs))),
            "counts": pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(batch["n"].to_numpy(), runs))),
            "low": at(low), "high": at(ends - 1), "numbers": distinct})


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    for batch in batches:
        found = []
        for pieces in batch["pieces"].to_pylist():
            runs, last, missing = [], None, 0
            for piece in pieces:
                runs += zip(piece["symbols"], piece["counts"])
                if piece["low"] is not None:
                    missing += piece["high"] - piece["low"] + 1 - piece["numbers"]
                    missing += max(0, piece["low"] - last - 1) if last is not None else 0
                    last = piece["high"]
            faults = dict.fromkeys("bdtc", 0)
            illegal, before = 0, None
            for (role, fault), n in runs:
                faults[fault] += n
                illegal += n - 1 + (before is not None and before + role not in LEGAL)
                before = role
            cost, audit = cheapest_edits(runs)
            found.append((missing, faults["b"], faults["d"], faults["t"], illegal, cost, audit))
        columns = list(zip(*found)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [batch["conversation"], *[pa.array(column, pa.int64()) for column in columns[:-1]],
             pa.array(columns[-1], pa.string())], ["conversation", *names])


def apply_repairs(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The repaired turns: the conversation's id, ``turn`` (from 0), ``role``, ``text`` and ``edit``.

    ``repairs`` comes from :func:`find_repairs` on the same turns. Inserted turns have an empty
    text. Each conversation's turns lie in order in one partition, so its texts pass through one
    task, as a stream.
    """
    rows = _ordered(turns, conversation)
    # A conversation's audit sorts before its turns.
    audits = repairs.select(F.col(conversation).alias("conversation"), "audit")
    both = (rows.withColumn("audit", F.lit(None).cast("string")).unionByName(audits, allowMissingColumns=True)
            .repartition("conversation")
            .sortWithinPartitions("conversation", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "content")
            .select("conversation", "role", "text", "audit"))
    id_type = rows.schema["conversation"].dataType.simpleString()
    return both.mapInArrow(_edit, f"conversation {id_type}, turn long, role string, text string, edit string"
                           ).withColumnRenamed("conversation", conversation)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    owner = audit = None                    # the conversation's id, as an array of one, and its edits
    at = turn = 0
    state = START
    for batch in batches:
        source, owners, out = [], [], []
        ids = pa.concat_arrays([batch["conversation"], owner]) if owner is not None else batch["conversation"]
        whose = len(batch)                  # where ``ids`` has the current conversation

        def insert() -> None:
            nonlocal at, turn, state
            while audit is not None and audit[at:at + 1] == "I":
                state = other_speaker(state)
                source.append(None)
                owners.append(whose)
                out.append((turn, ROLES[state], "I"))
                at, turn = at + 1, turn + 1

        for row, (role, edits) in enumerate(zip(batch["role"].to_pylist(), batch["audit"].to_pylist())):
            if edits is not None:
                audit, at, turn, state, whose = edits, 0, 0, START, row
                insert()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                if edit == "K":
                    state = ALLOWED[role[0], state]
                else:
                    state = other_speaker(state)
                    role = ROLES[state]
                source.append(row)
                owners.append(whose)
                out.append((turn, role, edit))
                turn += 1
            insert()
        if len(batch):
            owner = ids.slice(whose, 1)
        turns, roles, edits = zip(*out) if out else ([], [], [])
        yield pa.RecordBatch.from_pydict({
            "conversation": ids.take(pa.array(owners, pa.int64())), "turn": pa.array(turns, pa.int64()),
            "role": pa.array(roles, pa.string()),
            "text": pc.fill_null(batch["text"].take(pa.array(source, pa.int64())), ""),
            "edit": pa.array(edits, pa.string())})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines ``role:text``, which come in order."""
    owner = digest = None
    for batch in batches:
        done, digests = [], []
        starts = (row == 0 for row in batch["turn"].to_pylist())
        lines = zip(starts, batch["role"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist())
        for row, (start, role, text) in enumerate(lines):
            if start:
                if digest is not None:
                    done.append(owner)
                    digests.append(digest.hexdigest())
                owner, digest = batch["conversation"].slice(row, 1), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(role.encode() + b":" + text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(done), pa.array(digests)], ["conversation", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([owner, pa.array([digest.hexdigest()])], ["conversation", "sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """:func:`find_repairs` with ``repaired_sha256``, the digest of the repaired lines ``role:text``.

    One row for each id in ``conversations``; those without turns have no faults and no edits.
    """
    repairs = durable(find_repairs(turns, conversation))
    repaired = apply_repairs(turns, repairs, conversation).withColumnRenamed(conversation, "conversation")
    id_type = repaired.schema["conversation"].dataType.simpleString()
    digests = repaired.mapInArrow(_digest, f"conversation {id_type}, sha256 string")
    counts = [name for name in repairs.columns if name not in (conversation, "audit")]
    found = repairs.withColumnRenamed(conversation, "repaired")
    every = conversations.select(F.col(conversation).alias("id")).distinct()
    return (every.join(found, F.col("id").eqNullSafe(F.col("repaired")), "left")
            .join(digests, F.col("id").eqNullSafe(F.col("conversation")), "left")
            .select(F.col("id").alias(conversation), *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))

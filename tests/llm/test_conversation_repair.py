"""Conversation repair against a search over single edits, on turns made up for the test."""

import hashlib
import heapq
import random
import re

import numpy as np

from cargolake.llm import turn_grammar
from cargolake.llm.conversation_repair import repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"
DUE = {0: 2, 1: 2, 3: 2, 2: 3}
LEADS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def cheapest_edits(turns):
    """Cost and letters of the best edits of (initial, fault) turns, cheapest first."""
    seen, waiting = set(), [(0, "", 0, 0)]
    while True:
        cost, edits, place, state = heapq.heappop(waiting)
        if place == len(turns) and state in (0, 3):
            return cost, edits
        if (place, state) in seen:
            continue
        seen.add((place, state))
        heapq.heappush(waiting, (cost + 3, edits + "I", place, DUE[state]))
        if place < len(turns):
            role, fault = turns[place]
            heapq.heappush(waiting, (cost + 4, edits + "D", place + 1, state))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(waiting, (cost + 3 + more, edits + "R", place + 1, DUE[state]))
                if (role, state) in LEADS:
                    heapq.heappush(waiting, (cost + more, edits + "K", place + 1, LEADS[role, state]))


def plain(rows):
    """The report and the repaired turns of one conversation."""
    rows = [(turn, role or "", text or "") for _, turn, role, text, _ in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append((role[:1], fault))
    cost, edits = cheapest_edits(faults)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(faults, faults[1:]))
    repaired, waiting = [], iter(rows)
    for edit in edits:
        due = "assistant" if repaired and repaired[-1][0].startswith("u") else "user"
        _, role, text = (0, due, "") if edit == "I" else next(waiting)
        if edit != "D":
            repaired.append((role if edit == "K" else due, text))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    counts = [sum(f == name for _, f in faults) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, digest), repaired


def made_up_turns(rng, conv_id, n):
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    texts = ["Yes.", "No", "Why?\n", " ", "", None, "Éa!", "Yes.\xa0"]
    number = lambda: rng.choice([None, *range(n)]) if rng.random() < 0.2 else rng.randrange(-n, 1 << 60 if n < 4 else 2 * n)
    return [(conv_id, number(), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.", "clash") for _ in range(n)]


def test_grammar_finds_the_cheapest_edits():
    rng = random.Random(1)
    sequences = [[rng.randrange(9) for _ in range(rng.randrange(1, 12))] for _ in range(400)] + [[8] * 50, [1, 2] * 40, [1] * 31]
    names = [*((role, "truncated" * cut) for role, cut in turn_grammar.SYMBOLS), ("", "blank")]
    rules, _ = turn_grammar.grammar([np.array(s) for s in sequences])
    assert len(rules) > 20
    for sequence, matrix in zip(sequences, turn_grammar.matrices([np.array(s) for s in sequences]), strict=True):
        cost, edits = turn_grammar.cheapest(turn_grammar.product(turn_grammar.BEGINNING, matrix))
        assert (cost, "".join(turn_grammar.pieces(edits))) == cheapest_edits([names[s] for s in sequence])


def test_same_as_plain_version(spark):
    rng = random.Random(7)
    talks = {i: made_up_turns(rng, i, rng.randrange(1, 9)) for i in range(300)}
    talks[None] = made_up_turns(rng, None, 5)
    talks[500] = made_up_turns(rng, 500, 4000)  # over many tasks and batches
    talks[501] = [(501, 3, "user", "Again.", "")] * 700
    turns = spark.createDataFrame([row for rows in talks.values() for row in rows], SCHEMA)
    known = spark.createDataFrame([(0,), (900,), (900,)], "conv_id long")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        reports = {r.conv_id: tuple(r)[1:] for r in repair_reports(turns, known).collect()}
        repaired = repaired_turns(turns).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert reports.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    expected = {i: plain(rows) for i, rows in talks.items()}
    assert reports == {i: report for i, (report, _) in expected.items()}
    held = sorted((r.conv_id is not None, r.conv_id or 0, r.place, r.role, r.text) for r in repaired)
    assert held == sorted((i is not None, i or 0, place, *turn) for i, (_, turns) in expected.items() for place, turn in enumerate(turns))


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_reports(turns).count() == repaired_turns(turns).count() == 0

"""Repeated lines against a plain reimplementation, and the index against a dictionary."""

import random
from collections import defaultdict

import numpy as np

from cargolake.llm import repeated_lines
from cargolake.llm.line_index import LineIndex
from cargolake.llm.repeated_lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, kept string"
BLANK = " \t\n\x0b\x0c\r"


def plain(texts, least=5):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))
    held = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(held[key(line)]) >= least and i != max(held[key(line)])
    return ["\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t in enumerate(texts)]


def test_same_as_plain_version(spark):
    rng = random.Random(5)
    shared = [f"Shared line number {i} which is long enough to count É" for i in range(12)] + ["short line", "x" * 39, "x" * 40]
    texts = [None, "", "\n\n"]
    for _ in range(60):
        lines = [rng.choice(shared) for _ in range(rng.randrange(8))]
        texts.append("\n".join(rng.choice([x, x.upper().replace("É", "é"), f"\t{x} \r", "\xa0" + x]) for x in lines))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    for keys_per_shard in (100_000, 3):
        rows = {r.doc_id: r for r in remove_repeated_lines(docs, keys_per_shard=keys_per_shard).collect()}
        assert [rows[i].kept for i in range(len(texts))] == plain(texts)
        assert all(r.n_lines - r.n_dropped == len(r.kept.split("\n")) or not r.kept for r in rows.values())


def test_empty_table_and_missing_ids(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    line = "a line that stands in every single document of this table"
    docs = spark.createDataFrame([(None, line, ""), (None, line, ""), *[(7, line, "")] * 3], SCHEMA)
    assert sorted(r.n_dropped for r in remove_repeated_lines(docs).collect()) == [0, 0, 0, 1, 1]


def test_index_finds_its_keys_and_no_others():
    rng = np.random.default_rng(0)
    keys, marks, counts, last = (rng.integers(-(1 << 62), 1 << 62, 5000) for _ in range(4))
    index = LineIndex.from_bytes(LineIndex.build(keys, marks, counts % 1000, last).to_bytes())
    slots = index.find(keys, marks)
    assert sorted(slots.tolist()) == list(range(5000))
    assert (index.last[slots] == last).all() and (index.counts[slots] == counts % 1000).all()
    assert (index.find(keys + 1, marks) == -1).all() and (index.find(keys, marks + 1) == -1).all()


def test_index_copies_follow_the_number_of_lines():
    for lines, shards in [(0, 1), (10**7, 1), (10**10, 1), (10**12, 50)]:
        assert lines / (shards * repeated_lines.index_copies(lines, shards)) <= repeated_lines.LINES_PER_COPY

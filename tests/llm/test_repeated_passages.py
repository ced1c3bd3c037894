"""Repeated passages against a brute-force search, on texts made up for the tests."""

import random

import pytest

from cargolake.llm.repeated_passages import remove_repeated_passages
from cargolake.llm.run_index import longest_other_match

SCHEMA = "doc_id long, text string, kept string"


def brute_force(texts, length):
    places = {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for a in range(len(d) - length + 1):
            places.setdefault(d[a : a + length], []).append((i, a))
    gone = [bytearray(len(d)) for d in data]
    for spots in places.values():
        if len(spots) > 1:
            for i, a in spots:
                gone[i][a : a + length] = b"\x01" * length
    return [bytes(c for c, g in zip(d, mask) if not g) for d, mask in zip(data, gone)], gone


def sample_texts(seed):
    rng = random.Random(seed)
    words = ["ab", "çé", "lorem", "x\x00y", "of", "the", "日本", "q"]
    fresh = lambda n: " ".join(rng.choice(words) + str(rng.randrange(1000)) for _ in range(n))
    passage = fresh(60)
    texts = [None, "", "short", "a" * 900, passage, passage, fresh(200) * 2]
    for _ in range(25):
        start, size = rng.randrange(len(passage) - 150), rng.randrange(80, 400)
        texts.append(fresh(rng.randrange(30)) + passage[start : start + size] + fresh(rng.randrange(30)))
    return texts


@pytest.mark.parametrize("indexed", [4096, 2])
def test_same_as_brute_force(spark, indexed):
    texts = sample_texts(indexed)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs, 200, indexed).collect()}
    kept, gone = brute_force(texts, 200)
    assert len(rows) == len(texts)
    for i in range(len(texts)):
        runs = sum(1 for a, b in zip(b"\x00" + bytes(gone[i]), gone[i]) if b and not a)
        assert (bytes(rows[i].kept), rows[i].n_removed, rows[i].n_spans) == (kept[i], sum(gone[i]), runs)


@pytest.mark.parametrize("indexed", [4096, 0])
def test_passages_that_repeat_only_inside_themselves(spark, indexed):
    rng = random.Random(5)
    fresh = lambda n: "".join(chr(rng.randrange(0x21, 0x7F)) for _ in range(n))
    texts = []
    for period in (1, 2, 7, 40, 63, 64, 65, 100, 136, 137, 138, 170, 199):
        for size in (200, 201, 200 + period - 1, 200 + period, 300, 399, 400):
            unit = fresh(period)
            texts.append(fresh(rng.randrange(250)) + (unit * 400)[:size] + fresh(rng.randrange(250)))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(docs, 200, indexed).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, 200)[0]


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    twice = spark.createDataFrame([(None, text, ""), (None, text, "")], SCHEMA)
    assert [r.n_removed for r in remove_repeated_passages(twice).collect()] == [300, 300]


def test_matches_of_every_position():
    rng = random.Random(3)
    for _ in range(60):
        strings = [bytes(rng.choice(b"ab\x00") for _ in range(rng.randrange(12))) for _ in range(4)]
        suffixes = [s[i:] for s in strings for i in range(len(s))]

        def common(a, b):
            n = 0
            while n < min(len(a), len(b)) and a[n] == b[n]:
                n += 1
            return n

        want = [max([0, *(common(s, o) for k, o in enumerate(suffixes) if k != i)]) for i, s in enumerate(suffixes)]
        assert [int(m) for part in longest_other_match(strings) for m in part] == want

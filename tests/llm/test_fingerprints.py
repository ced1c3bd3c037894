"""Likeness of fingerprints against the exact similarity, on texts made up for the tests."""

import hashlib
import random
from collections import Counter

from cargolake.llm.fingerprints import document_fingerprints


def terms(text):
    words = text.split(" ")
    return Counter(tuple(words[i : i + 5]) for i in range(len(words)))


def similarity(one, other):
    a, b = terms(one), terms(other)
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_follows_heavy_repeats(spark):
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = fresh(3)
    texts = []
    for i in range(60):
        phrase = shared if i % 3 else fresh(2)
        texts.append(" ".join(fresh(rng.randrange(50, 300)) + phrase * rng.randrange(20, 200) + fresh(rng.randrange(50, 300))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in document_fingerprints(docs).collect()}
    errors = []
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        errors += [rows[i].near_edited - similarity(text, edited), rows[i].near_next - similarity(text, following)]
    # 128 samples have a standard error of at most 0.045.
    assert max(map(abs, errors)) < 0.18
    assert abs(sum(errors) / len(errors)) < 0.02


def test_equal_short_and_missing_texts(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "one two"), (3, None), (4, "")], "doc_id long, text string")
    assert [r.near_next for r in document_fingerprints(docs).orderBy("doc_id").collect()] == [1.0, 0.0, 1.0, 0.0]


def test_edited_texts_and_odd_rows(spark):
    texts = ["", None, "añb", "日本 x y", "x" * 1001, "x" * 1001, "one  two\nthree", "w " * 200_000]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, own string, block int")
    rows = {r.doc_id: r for r in document_fingerprints(docs, blocks=3).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[4].fingerprint == rows[5].fingerprint != rows[6].fingerprint
    assert document_fingerprints(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "c")], "doc_id long, text string")
    assert sorted(r.near_next for r in document_fingerprints(twice).collect()) == [0.0, 0.0, 1.0]

"""Ranked search against plain Python arithmetic, with ties, odd rows and several query blocks."""

import math
import random
import re
from collections import Counter

import numpy as np

from cargolake.llm import lexical_search
from cargolake.llm.lexical_search import QueryBlock, Scorer, search_documents, tile_edges

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def terms(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def plain(docs, items, best=10):
    counts = [(i, Counter(terms(t))) for i, t, _ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text, _ in items:
        scored = []
        for doc, held in counts:
            m = 25 + (75 * sum(held.values()) * n_docs) // max(n_terms, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * ((10**9 * held[t]) // (1000 * held[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return rows


def made_up_texts(rng, n):
    parts = ["Alpha", "alpha", "beta", "Ñu", "ñu", "42", "x_y", "é", "日本", "gamma-delta", "\x00", "~", "\n"]
    parts += [f"w{i}" for i in range(40)]
    return ["".join(rng.choice(parts) + rng.choice([" ", " ", ", ", "."]) for _ in range(rng.randrange(1, 50))) for _ in range(n)]


def test_same_as_plain_version(spark, monkeypatch):
    rng = random.Random(8)
    texts = made_up_texts(rng, 250)
    docs = [(3 * i - 90, t, "clash") for i, t in enumerate([None, "", "--", *texts, *texts[:40]])]
    items = [(i, t, "clash") for i, t in enumerate([None, "", "unknownword", "w1 w1 w1 w2", *made_up_texts(rng, 30)])]
    expected = plain(docs, items)
    tables = spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)
    assert sorted(map(tuple, search_documents(*tables).collect())) == sorted(expected)
    monkeypatch.setattr(lexical_search, "QUERIES", 13)
    assert sorted(map(tuple, search_documents(*tables).collect())) == sorted(expected)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "one two", ""), (7, "one two", ""), (None, "one two", ""), (8, "three", "")], DOCS)
    items = spark.createDataFrame([(1, "one", ""), (1, "one", ""), (None, "three", "")], ITEMS)
    rows = [(r.item_id, r["rank"], r.doc_id) for r in search_documents(docs, items).collect()]
    assert Counter(rows) == Counter({(1, 1, None): 2, (1, 2, 7): 2, (1, 3, 7): 2, (None, 1, 8): 1})
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs.limit(0), items).count() == 0


def test_large_weights_stay_exact():
    rng = np.random.default_rng(4)
    term = np.arange(3000)
    times = rng.integers(1, 1 << 18, 3000)
    times[0] = 1 << 21  # its products alone pass 2^53
    block = QueryBlock([1], term, np.zeros(3000, np.int64), term, times)
    scorer = Scorer(block, rng.integers(1, 20_000, 3000), 100, 10**7)
    assert len(scorer.edges) > 4 and tile_edges(np.array([5, 5])) == [0, 2]
    lengths, held = np.array([10, 10**6]), rng.integers(1, 50, 6000)
    scores = scorer.scores(lengths, np.repeat([0, 1], 3000), np.tile(term, 2), held)
    for doc in (0, 1):
        m = 25 + 75 * int(lengths[doc]) * 100 // 10**7
        parts = zip(scorer.weights.tolist(), times.tolist(), held[3000 * doc : 3000 * doc + 3000].tolist(), strict=True)
        assert scores[0, doc] == sum(w * n * ((10**9 * tf) // (1000 * tf + 8 * m)) for w, n, tf in parts)

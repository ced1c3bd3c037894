"""Boosted trees on made-up columns, flat scoring against a plain walk, and held-out accuracy."""

import random

import numpy as np

from cargolake.llm import quality_classifier as classifier

SCHEMA = "doc_id long, text string, score string"


def walk(trees, row):
    """The score of one row, one tree and one node at a time."""
    total = trees.base
    for node in trees.roots:
        while trees.left[node] != node:
            node = (trees.left if row[trees.feature[node]] <= trees.threshold[node] else trees.right)[node]
        total += trees.value[node]
    return 1 / (1 + np.exp(-total))


def test_trees_learn_a_rule_of_two_columns():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 4))
    labels = (x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)
    noisy = np.where(rng.random(4000) < 0.05, ~labels, labels)
    trees = classifier.fit_trees(x[:3000], noisy[:3000])
    scores = trees.scores(x[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.97
    assert np.allclose(scores[:50], [walk(trees, row) for row in x[3000:3050]])


def test_statistics_do_not_depend_on_the_batch():
    texts = ["", " \n ", "One two, one two.\nOne two, one two.", "É" * 40, "a", "#!$ 12\n\n12 #!$"]
    together = classifier.document_statistics(texts)
    assert np.array_equal(together, np.concatenate([classifier.document_statistics([t]) for t in texts]))
    assert not together[:2].any() and together[2:].any(axis=1).all()


def test_odd_rows_and_held_out_labels(spark):
    rng = random.Random(3)
    good = [" ".join(f"word{rng.randrange(900)}" for _ in range(rng.randrange(5, 400))) + "." for _ in range(200)]
    bad = [" | ".join(f"{rng.randrange(90)}#" for _ in range(rng.randrange(5, 400))) for _ in range(200)]
    texts = [*good, *bad]
    docs = spark.createDataFrame([*((i, t, "clash") for i, t in enumerate(texts)), (900, None, ""), (901, "", ""), (None, "x y", "")], SCHEMA)
    docs = docs.union(docs.filter("doc_id = 5"))
    held = {r.doc_id for r in docs.filter(classifier.held_out(docs.doc_id)).collect()}
    # Held-out labels are turned round: a model that learned them would fail below.
    truth = [(i, int(i < 200)) for i in range(400)]
    labels = spark.createDataFrame([(i, 1 - q if i in held else q) for i, q in truth] + [(None, 1), (3, None)], "doc_id long, quality int")
    trees = classifier.fit_quality_classifier(docs, labels)
    rows = classifier.classify_documents(docs, trees).collect()
    assert len(rows) == 404 and all(0 <= r.score <= 1 for r in rows)
    scores = {r.doc_id: r.score for r in rows}
    assert 60 < len(held) < 140
    assert np.mean([(scores[i] >= 0.5) == q for i, q in truth if i in held]) > 0.97
    assert scores[900] == scores[901]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    trees = classifier.fit_quality_classifier(docs, labels)
    assert [r.score for r in classifier.classify_documents(docs, trees).collect()] == [0.5]
    assert classifier.classify_documents(docs.limit(0), trees).count() == 0

"""The network's gradient, and held-out accuracy on texts made up for the tests."""

import random

import numpy as np

from cargolake.llm import gated_network
from cargolake.llm.toxicity import fit, fit_on_tables, score_documents

SCHEMA = "doc_id long, text string, score string"


def labelled(n, seed):
    """Invented words; a label-1 text also holds words with one of two marked stems."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ne", "su"]) for _ in range(rng.randrange(1, 5)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(5, 300))]
        labels.append(i % 4 == 0)
        if labels[-1]:
            for _ in range(2 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(["zakk", "vruld"]) + word())
        texts.append(" ".join(words))
    return texts, np.array(labels, np.float32)


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    x, labels = rng.standard_normal((5, 3, 4)), np.array([1.0, 0, 1])
    present = np.ones((5, 3))
    present[3:, 1] = 0
    weights = {k: v.astype(np.float64) for k, v in gated_network.new_weights(4).items()}
    _, grads = gated_network.gradients(x, present, labels, weights)
    for name, value in weights.items():
        at = tuple(rng.integers(0, s) for s in value.shape)
        loss = []
        for step in (0.01, -0.01):
            moved = value.copy()
            moved[at] += step
            loss.append(gated_network.gradients(x, present, labels, weights | {name: moved})[0])
        assert abs(grads[name][at] - (loss[0] - loss[1]) / 0.02) < 1e-4


def test_held_out_accuracy():
    model = fit(*labelled(1200, 1))
    texts, labels = labelled(400, 2)
    assert ((model.scores(texts) >= 0.5) == labels).mean() > 0.97


def test_odd_rows(spark):
    texts, labels = labelled(300, 3)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None, None), (1000, "", ""), (1001, texts[0] * 200, "")], SCHEMA)
    marks = spark.createDataFrame([(i, int(v)) for i, v in enumerate(labels)] + [(2000, None)], "doc_id long, toxic int")
    model = fit_on_tables(docs, marks)
    scores = score_documents(docs, model).collect()
    assert len(scores) == 303 and all(0 <= r.score <= 1 for r in scores)
    assert score_documents(spark.createDataFrame([], SCHEMA), model).count() == 0

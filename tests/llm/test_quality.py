"""Text statistics against a plain count, and trees on made-up columns."""

import random
import re

import numpy as np

from cargolake.llm import boosted_trees
from cargolake.llm.quality import fit_quality, judge_documents, text_statistics

SCHEMA = "doc_id long, text string, kept string"


def plain(text):
    word = r"[^\x20\x09-\x0D]+"
    words, lines = re.findall(word, text), [x for x in text.split("\n") if re.search(word, x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    return [
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    ]


def odd_texts():
    rng = random.Random(4)
    parts = ["a", "b", "ça", "日本", "#*", "<|>", "\xa0", "\x1c", " ", " ", " ", " ", "\n", "\t", "\r\n", "\x0b"]
    texts = ["", " ", "\n\n", "a b c d", "a b c d e a b c d e", "a a a a a a a"]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randrange(120))) for _ in range(300)]


def test_counts_same_as_plain():
    texts = odd_texts()
    assert text_statistics(texts)[0].tolist() == [plain(t) for t in texts]
    assert text_statistics([])[0].shape == (0, 5)


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    labels = ((x[:, 0] < 0.6) & (x[:, 1] > 0.2)).astype(float)
    labels = np.where(rng.random(4000) < 0.05, 1 - labels, labels)
    model = boosted_trees.fit(x[:3000], labels[:3000], [-1, 0, 1])
    assert ((model.predict(x[3000:]) > 0) == labels[3000:]).mean() > 0.92
    for column, sign in ((0, -1), (2, 1)):
        row = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
        row[:, :, column] = np.linspace(0, 1, 40)
        steps = np.diff(model.predict(row.reshape(-1, 3)).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-9).all()


def test_verdicts(spark):
    rng = random.Random(6)
    good = [" ".join(f"word{rng.randrange(900)}" for _ in range(50)) for _ in range(60)]
    bad = [f"#{i} ** $$ << >> " * 4 + f"| {i} | x" * 20 for i in range(60)]
    texts = [None, "", *good, *bad]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 62)) for i in range(2, len(texts))], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judge_documents(docs, fit_quality(docs, labels)).collect()}
    assert [r.doc_id for r in rows.values() if r.kept] == list(range(2, 62))
    assert rows[0].base_failed and rows[0].n_words == 0
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_documents(empty, fit_quality(empty, labels)).count() == 0

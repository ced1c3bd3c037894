"""Near-duplicate classes against all pairs, on texts made up for the tests."""

import random

import numpy as np
import pytest

from cargolake.llm.near_duplicates import near_duplicate_classes
from cargolake.llm.signature_forest import LINKED, Meeting, candidate_links, matched_depth, signatures
from cargolake.llm.words import shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, class_id string"


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts):
    sets = [shingles(t) for t in texts]
    near = lambda a, b: a == b or (a and b and len(a & b) >= 0.8 * len(a | b))
    links = [[j for j in range(len(texts)) if j != i and near(sets[i], sets[j])] for i in range(len(texts))]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(texts))]
    return [(i, root[i], len(links[i])) for i in range(len(texts))]


@pytest.mark.parametrize("block", [2048, 7])
def test_same_as_all_pairs(spark, block):
    rng = random.Random(block)
    fresh = lambda n: [f"w{rng.randrange(5000)}é" for _ in range(n)]
    texts = [None, "", " \n", "one", "one", "one two three", "\x1cone two three"]
    for size in (40, 150, 600):
        base = fresh(size)
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 50)):
                words[rng.randrange(size)] = fresh(1)[0]
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += [" ".join(fresh(50)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = near_duplicate_classes(docs, block=block).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in rows) == all_pairs(texts)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b", ""), (3, "a b", ""), (3, "a b", ""), (4, "x", "")], SCHEMA)
    rows = [(r.doc_id, r.class_id, r.n_links) for r in near_duplicate_classes(docs).collect()]
    assert sorted(rows, key=str) == [(3, None, 2), (3, None, 2), (4, 4, 0), (None, None, 2)]


def test_prefix_is_shortened_to_the_recall():
    assert matched_depth(0.8, 0.9999) < matched_depth(0.8, 0.99) < matched_depth(0.95, 0.9999)


def _signed(spark, texts):
    words, counts = word_hashes([t.encode() for t in texts])
    rows = [(i, s.tobytes()) for i, s in enumerate(signatures(*shingle_hashes(words, counts, 5)))]
    return spark.createDataFrame(rows, "text_id long, signature binary")


def test_shared_boilerplate_links_nobody(spark):
    """5,000 texts share half their words, so a quarter to half of all shingles, and none is a near duplicate."""
    rng = random.Random(3)
    common = " ".join(f"common{i}" for i in range(60))
    texts = [f"{common} {' '.join(f'w{rng.randrange(9999)}' for _ in range(60))}" for _ in range(5000)]
    links = candidate_links(_signed(spark, texts), 0.8, 0.9999)
    assert links.count() == 0


def test_recall_of_pairs_at_the_threshold(spark):
    rng = random.Random(4)
    texts, wanted = [], 0
    for _ in range(800):
        words = [f"w{rng.randrange(9999)}" for _ in range(200)]
        edited = list(words)
        for at in range(20, 180, 40):
            edited[at] = "edited"
        texts += [" ".join(words), " ".join(edited)]
        a, b = map(shingles, texts[-2:])
        wanted += 0.8 <= len(a & b) / len(a | b) < 0.83
    assert wanted == 800
    found = {tuple(sorted(r)) for r in candidate_links(_signed(spark, texts), 0.8, 0.9999).collect()}
    assert len(found & {(i, i + 1) for i in range(0, 1600, 2)}) >= 0.999 * wanted


def test_near_texts_hang_together_however_they_arrive():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 256, (6, 192))
    values = np.where(rng.random((300, 192)) < rng.choice([0.02, 0.1, 0.2], (300, 1)), rng.integers(0, 256, (300, 192)), base[rng.integers(0, 6, 300)]).astype(np.uint8)
    ids = rng.permutation(300)
    near = (values[:, None] == values).mean(axis=2) >= 0.8
    for size in (300, 7, 1):
        meeting, root = Meeting(), np.arange(300)
        links = [link for a in range(0, 300, size) for link in meeting.add(ids[a : a + size], values[a : a + size])]
        assert len(links) < 300 and min(like for *_, like in links) >= LINKED
        for a, b, _ in links:
            root[root == root[b]] = root[a]
        assert all(root[ids[i]] == root[ids[j]] for i, j in zip(*np.nonzero(near), strict=True))


def test_word_hashes_follow_the_bytes():
    texts = [b"", b"a b a", b" \t", b"ab\x0ba", "é\xa0é é\x85".encode()]
    hashes, counts = word_hashes(texts)
    words = [w for t in texts for w in t.split()]
    assert counts.tolist() == [len(t.split()) for t in texts]
    same = np.array([[a == b for b in words] for a in words])
    assert ((hashes[:, None] == hashes) == same).all()

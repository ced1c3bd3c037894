"""Packing: every token placed once, no capacity exceeded, few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cargolake.llm.packing import Capacity, best_fit, pack_documents
from cargolake.llm.tokens import tokenizer_folder

SCHEMA = "doc_id long, text string, offset string"


@pytest.mark.parametrize("choose", ["norm", "dot"])
def test_capacities_hold(choose):
    lengths = np.random.default_rng(1).integers(1, 101, 2000)
    capacity = Capacity(tokens=100, documents=4, attention=7000 + 3000, choose=choose)
    sequence, offset = best_fit(lengths, capacity)
    held = defaultdict(list)
    for s, o, n in zip(sequence, offset, lengths, strict=True):
        held[s].append((o, n))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        assert sum(n for _, n in pieces) <= 100 and len(pieces) <= 4 and sum(n * n for _, n in pieces) <= 10_000
    assert len(held) <= 1.05 * lengths.sum() / 100


def test_documents_are_placed_whole(spark):
    library = Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    texts = [None, "", "one two", "one two", "word " * 3000, *(f"text {i} " * (i % 90) for i in range(300))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert sum(r.length for r in pieces[i]) == len(ids)
        assert all(r.length == 2048 for r in pieces[i][1:])
        for r in pieces[i]:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 2 + sum(r.length for r in rows) / 2048
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0

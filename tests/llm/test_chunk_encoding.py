"""Ids from chunks and words against the tokenizers library on whole texts."""

import os
import random
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from cargolake.llm.chunk_encoding import ChunkEncoder, cuts, encode_documents
from cargolake.llm.tokens import ByteEncoder, WordEncoder, tokenizer_folder


def odd_texts():
    rng = random.Random(2)
    parts = [
        "word", "It's", "THE", "naïve", "éa", "́", "日本語", "12", "!!", "<|endoftext|>", "<|startoftext|>x",
        " ", "  ", "\n", "\n\n", "\t", "\xa0", " ", "\x1c", "\x1f", "\x85", "\x00", "​", "Σς", "İ", "🙂",
    ]
    texts = ["", " ", "x" * 5000, "ab " * 3000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += [" ".join(rng.choice(parts[:12]) for _ in range(3000)) for _ in range(3)]
    return texts


def test_chunks_give_the_ids_of_whole_texts():
    library = Tokenizer.from_file(os.path.join(tokenizer_folder(), "word_bpe_49k.json"))
    encoder = ChunkEncoder(tokenizer_folder())
    assert any(len(cuts(t.encode())) > 2 for t in odd_texts())
    for text in odd_texts():
        ids, decoded = encoder.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text[:80])
        assert decoded.decode() == library.decode(want, skip_special_tokens=False)


def test_every_character_alone_and_before_a_full_stop():
    library = Tokenizer.from_file(os.path.join(tokenizer_folder(), "word_bpe_49k.json"))
    encoder = WordEncoder(tokenizer_folder())
    characters = [c for c in map(chr, range(0x110000)) if unicodedata.category(c) not in ("Cn", "Co", "Cs")]
    texts = [text for c in characters for text in (c, f"{c}.", f"a{c}!")]
    for start in range(0, len(texts), 50_000):
        part = texts[start : start + 50_000]
        for text, want in zip(part, library.encode_batch(part, add_special_tokens=False), strict=True):
            assert np.frombuffer(encoder.encode(encoder.words(text))[0], "<u4").tolist() == want.ids, repr(text)


def test_words_give_the_byte_level_ids_of_whole_texts():
    library = Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    encoder = ByteEncoder(tokenizer_folder())
    for text in odd_texts():
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, repr(text[:80])


def test_nulls_and_empty_table(spark):
    schema = "doc_id long, text string, ids string"
    assert encode_documents(spark.createDataFrame([], schema)).count() == 0
    rows = encode_documents(spark.createDataFrame([(None, None, "x"), (1, "", None)], schema)).collect()
    assert [bytes(r.ids) for r in rows] == [b"", b""]

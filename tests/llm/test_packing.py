import os
import random

import numpy as np
from tokenizers import Tokenizer

from matspark.llm.packing import byte_tokenizer, pack


def test_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's  the first\ttext,\n\n with 123 numbers ", None, "", "ünïcode 漢字 😀   x\u0085y", "<|endoftext|>", " a <|endoftext|>  <|endoftext|>b c", "word " * 9000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "same", "x")], "doc_id long, text string, tokens string").repartition(4)
    rows = pack(docs, path, length=64).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    at = 0
    for sequence, offset, length in places:
        assert (sequence * 64 + offset, offset + length <= 64) == (at, True)
        at += length
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in mine]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine)])[:-1].tolist()
        assert {r.doc_tokens for r in mine} == {len(ids)}
    assert sum(r.doc_id is None for r in rows) >= 1
    assert pack(docs.limit(0), path).count() == 0


def test_ids_are_those_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, library = byte_tokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(3)
    marks = ["<|endoftext|>", "  ", "\n", "\u00a0", "\u2028", "'ll", "'S", "½", "٣", "é", "e\u0301", "한국", "🏳️‍🌈", "\x00", "\x1c", "the", " token", "ization", "12", "!?", "A", "zz"]
    for _ in range(3000):
        text = "".join(rng.choices(marks, k=rng.randrange(30)))
        assert np.frombuffer(ours.encode(text), ours.kind).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(ours.encode("a" * 300_000)) > 0

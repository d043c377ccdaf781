import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_on_small_documents(spark, scratch):
    rng = random.Random(12)
    text = lambda: "\n".join(" ".join(f"w{rng.randrange(9999)}" for _ in range(30)) for _ in range(5))
    first, second, third = text(), text(), text()
    near = [line.split(" ") for line in third.split("\n")]
    for words in near:
        # two changed words leave the line itself in place
        words[0], words[1] = "other", "start"
    rows = [
        (1, first), (2, "too short"), (3, first), (4, None), (5, second + "\ntoken=abcdef123456 made up for the test"), (6, third),
        (7, "\n".join(" ".join(w) for w in near)), (8, "again and again " * 50),
    ]
    rows = [(i, t, "en", None, len(t or "")) for i, t in rows]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: tokenizer.decode(np.frombuffer(r.tokens, "<u4")[:-1].tolist()) for r in packed}
    assert {1, 5, 6} <= set(found) <= {1, 5, 6, 7}
    assert found[1] == first and found[6] == third
    assert found[5] == second + "\n<assign> made up for the test"

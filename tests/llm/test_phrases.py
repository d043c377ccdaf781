import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from matspark.llm import phrases
from matspark.llm.phrases import collocations


def brute_force(rows, least, top):
    """lang, rank, phrase, a, l, r, n, score by plain counting."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


# made up for the test: repeated phrases over all shards, odd white space, marks and missing values
SENTENCES = ["New York City is big", "in new york city, new york", "the big  apple\tpie", "The Big apple. Pie", "à la carte à la mode", "la la la la"]
ROWS = [(i, f"{SENTENCES[i % 6]}\n{SENTENCES[i * i % 5]}\x0b{SENTENCES[i // 7 % 6]}", ["en", "fr", None][i % 3]) for i in range(90)]
ROWS += [(None, None, None), (5, "", "en"), (6, " ... ", "de"), (7, "la " * 3000, "fr"), (7, "la " * 3000, "fr"), (8, " x \x1c  x", "en")]


@pytest.mark.parametrize("shards, cells", [(2, 1 << 16), (1, 1 << 16), (4, 64)])
def test_equals_plain_counting(spark, shards, cells, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").repartition(5)
    monkeypatch.setattr(phrases, "count_phrases", partial(phrases.count_phrases, cells=cells))
    got = collocations(docs.withColumn("phrase", docs.text), least=5, top=8, shards=shards)
    assert sorted(map(tuple, got.collect())) == brute_force(ROWS, 5, 8)


def test_counts_travel_in_few_bytes():
    """A phrase met once takes less than its hash of 8 bytes and a count."""
    rng = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{x}" for x in rng.integers(0, 400, 2000)) for _ in range(100)])
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 100), texts], ["lang", "text"])
    reached = np.zeros(1 << 16, np.uint8)
    rows = pa.Table.from_batches(phrases._count(iter([batch]), 1, 1, 3, reached, 4))
    found = rows.filter(pa.compute.equal(rows["words"], 3))
    packed = b"".join(x.as_py() for c in ("codes", "n") for x in found[c])
    words = [t.split() for t in texts.to_pylist()]
    distinct = len({tuple(w[i : i + 3]) for w in words for i in range(1998)})
    assert sum(len(x.as_buffer()) for x in found["codes"]) == 8 * distinct
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 7.5 * distinct


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    assert sorted(map(tuple, collocations(docs, top=100).collect())) == brute_force(rows, 10, 100)

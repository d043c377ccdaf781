import random
from collections import Counter

import numpy as np

from matspark.llm import near_duplicates
from matspark.llm.near_duplicates import components, near_duplicate_groups, signatures


def runs(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a, b):
    return (runs(a) & runs(b)).total() / (runs(a) | runs(b)).total()


def groups_of(links, nodes):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def text(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_agreement_is_the_weighted_similarity():
    rng = random.Random(8)
    for n, changes, copies in ((400, 8, 1), (60, 2, 3), (3000, 100, 1), (7, 0, 40)):
        base = text(rng, n) * copies
        pair = [" ".join(base), " ".join(edited(rng, base, changes) if changes else base[: len(base) * 2 // 3])]
        a, b = signatures(pair)
        assert abs((a == b).mean() - similarity(*pair)) < 0.09


def test_components_match_a_plain_search(spark):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 560)]
    want = {n: r for n, r in groups_of(links, {x for e in links for x in e}).items() if n != r}
    assert {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == want


def test_groups_of_planted_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TOGETHER", 20)
    rng = random.Random(10)
    texts = {}
    for i in range(40):
        words = text(rng, 300)
        texts[10 * i] = texts[10 * i + 1] = " ".join(words)
        texts[10 * i + 2] = " ".join(edited(rng, words, 3))
        texts[10 * i + 3] = " ".join(edited(rng, words, 60))
    hot = text(rng, 200)
    texts |= {1000 + i: " ".join(edited(rng, hot, 1)) for i in range(90)}
    rows = [(i, t, "x") for i, t in texts.items()]
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()}
    assert found == {i: 1000 if i >= 1000 else i if i % 10 == 3 else i - i % 10 for i in texts}


def test_size_of_parts_does_not_change_groups(spark, monkeypatch):
    rng = random.Random(12)
    base = text(rng, 400)
    rows = [(i, " ".join(edited(rng, base, 1))) for i in range(60)]
    # each of these is similar to some of the copies only
    for i in range(60, 90):
        at = rng.randrange(20, 340)
        rows.append((i, " ".join(base[:at] + text(rng, 38) + base[at + 38 :])))
    docs, found = spark.createDataFrame(rows, "doc_id long, text string"), []
    for together in (1000, 10):
        monkeypatch.setattr(near_duplicates, "TOGETHER", together)
        found.append({r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()})
    assert found[0] == found[1]


def test_odd_rows(spark):
    rows = [(4, None), (3, ""), (2, " \n"), (9, "one two"), (8, "One  two"), (7, "one"), (7, "one"), (None, "one two"), (None, "alone here"), (5, "w " * 200_000)]
    found = sorted((str(r.doc_id), r.group_id) for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found[:8] == [("2", 2), ("3", 2), ("4", 2), ("5", 5), ("7", 7), ("7", 7), ("8", 8), ("9", 8)]
    assert sorted(g for i, g in found[8:])[1] == 8 and min(g for _, g in found[8:]) < 0
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

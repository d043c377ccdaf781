import random
import re

from matspark.llm.lines import drop_repeated_lines


def within_one_word(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_comparing_all(docs, near):
    """Lines in order of document and place, each compared with all before it."""
    seen, out = [], {}
    for i, text in sorted(docs.items()):
        kept = []
        for line in text.split("\n"):
            words = re.split("[ \t]+", line)
            fits = near[0] <= len(words) <= near[1]
            again = line.strip() and any(line == l or fits and near[0] <= len(w) <= near[1] and within_one_word(words, w) for l, w in seen)
            if line.strip():
                seen.append((line, words))
            if not again:
                kept.append(line)
        out[i] = "\n".join(kept)
    return out


def test_same_as_comparing_all_lines(spark):
    rng = random.Random(11)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(60)]

    def line():
        words = rng.choice(lines).split(" ")
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(2)] = [rng.choice("abcxyz")] * rng.randrange(2)
        return " ".join(words)

    docs = {i: "\n".join(line() for _ in range(rng.randrange(1, 7))) for i in range(80)}
    found = drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), near_words=(5, 8))
    assert {r.doc_id: r.text for r in found.collect()} == by_comparing_all(docs, (5, 8))


def test_long_lines_with_one_word_changed(spark):
    words = [f"w{i % 977}" for i in range(30_000)]
    changed, longer, other = list(words), list(words), list(words)
    changed[20_000] = "x"
    longer.insert(7, "x")
    other[5] = other[25_000] = "y"
    docs = {i: " ".join(w) for i, w in enumerate((words, changed, longer, other))}
    found = drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == docs | {1: "", 2: ""}


def test_odd_rows(spark):
    long = "\n".join(f"line {i}" for i in range(20_000))
    rows = [(1, "a\n\nb\na", 5, "x"), (2, "b", 6, "y"), (3, None, None, None), (4, "", 1, "x"), (5, "c\n ", 1, "x"), (5, "c\n ", 1, "x"), (None, "b", 1, "x"), (6, long, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pos int, first string")
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted([tuple(r) for r in found.collect()], key=str) == sorted(
        [(1, "a\n", 5, "x"), (2, "", 6, "y"), (3, None, None, None), (4, "", 1, "x"), (5, "c\n ", 1, "x"), (5, "c\n ", 1, "x"), (None, "b", 1, "x"), (6, long, 1, "x")], key=str
    )
    assert drop_repeated_lines(docs.limit(0)).count() == 0

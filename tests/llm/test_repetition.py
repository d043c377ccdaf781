import random

from matspark.llm.repetition import covered, judge_repetition, repeat_lengths, text_stats

import numpy as np


def longest_repeats(tokens):
    """For each position, by comparing it with every other one."""
    def common(i, j):
        n = 0
        while max(i, j) + n < len(tokens) and tokens[i + n] == tokens[j + n]:
            n += 1
        return n

    return [max((common(i, j) for j in range(len(tokens)) if j != i), default=0) for i in range(len(tokens))]


def test_repeat_lengths_match_comparing_all_positions():
    rng = random.Random(1)
    for _ in range(200):
        tokens = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(40))]
        assert repeat_lengths(np.array(tokens, np.int64)).tolist() == longest_repeats(tokens)


def test_covered_unites_windows_seen_twice():
    rng = random.Random(2)
    for _ in range(100):
        tokens = [rng.randrange(3) for _ in range(rng.randrange(3, 40))]
        windows = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert set(np.flatnonzero(covered(repeat_lengths(np.array(tokens)), 3))) == inside


def test_text_figures():
    found = text_stats(["a b\xa0c é#\n\na b\xa0c é#\n x", None, "", "a b\xa0c é#"], 2)
    assert found["n_words"].tolist() == [7, 0, 0, 3]
    assert found["word_chars"].tolist() == [13, 0, 0, 6]
    assert found["n_symbols"].tolist() == [2, 0, 0, 1]
    assert found["n_dup_lines"].tolist() == [1, 0, 0, 0]
    assert found["n_repeat_words"].tolist() == [6, 0, 0, 0]
    assert found["longest_passage"].tolist() == [3, 0, 0, 0]


def test_judgement_of_odd_rows(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    passage = " ".join(f"again{i}" for i in range(40))
    rows = [
        (1, clean, "x"), (1, clean, "x"), (None, clean, None), (2, None, "x"), (3, "", "x"), (4, "short text", "x"),
        (5, " ".join([passage] * 3), "x"), (6, " ".join(f"w{i}" for i in range(300_000)) + " " + passage, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    judged = judge_repetition(docs)
    assert judged.columns == ["doc_id", "text", "quality"]
    kept = [(r.doc_id, r.quality.base_failed, r.quality.kept) for r in judged.collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, False, True), (1, False, True), (None, False, True), (2, True, False), (3, True, False), (4, True, False), (5, True, False), (6, False, True)], key=str
    )
    assert judge_repetition(docs.limit(0)).count() == 0

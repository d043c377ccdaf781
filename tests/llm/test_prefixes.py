import hashlib
import re

import pytest

from matspark.llm.prefixes import gathered, prefix_tree


def brute_force(conversations):
    """Nodes of the tree from a dictionary of conversation id to its (role, text) turns."""
    nodes = {}
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    found = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes)
        ends = sorted(c for c, turns in conversations if tuple(turns) == path)
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        found.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), children(path), sum(children(p) == 0 for p in below),
            sum((len(nodes[p]) - 1) * words(p) for p in below), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(found, key=lambda r: (r[0], r[1]))


# made-up chat turns, with a common first turn, copies, beginnings of others and conversations without a turn
GREETING = ("user", "hello there  you")
TALKS = [(i, [GREETING][: i % 4] + [("user", f"question {i % 5}"), ("bot", "yes " * (i % 3)), ("", "")][: i % 7 % 4]) for i in range(0, 300, 2)]
TALKS += [(7, []), (9, [("user", f"turn {k % 2}") for k in range(60)]), (11, [("us", "erhello"), ("a", "b")]), (13, [("user", "hello"), ("a", "b")]), (-3, [GREETING])]


@pytest.mark.parametrize("shard_ids", [1, 50, 2048])
def test_equals_plain_tree(spark, shard_ids):
    rows = [(c, t, "x") for c, t in TALKS] + [(None, [GREETING], "x")]
    talks = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, key string").repartition(5)
    got = prefix_tree(talks, shard_ids=shard_ids).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1])) == brute_force(TALKS)


def test_gathers_turns_in_order(spark):
    rows = [(1, 2, "b", "later"), (1, None, None, "first"), (1, 2, "a", None), (1, 2, "a", None), (None, 0, "a", "lost"), (2, 0, "a", "x")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gathered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", "first"), ("a", ""), ("a", ""), ("b", "later")], 2: [("a", "x")]}


def test_empty_and_missing(spark):
    kind = "conv_id long, turns array<struct<role:string,text:string>>"
    assert prefix_tree(spark.createDataFrame([], kind)).count() == 0
    got = prefix_tree(spark.createDataFrame([(4, None), (5, [(None, None)]), (5, [(None, None)])], kind)).collect()
    assert sorted(map(tuple, got)) == brute_force([(4, []), (5, [("", "")]), (5, [("", "")])])

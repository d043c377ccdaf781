import numpy as np
from pyspark.sql import functions as F

from matspark.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(ids, vectors, query, k):
    v = vectors.astype(float)
    q = v[ids.index(query)]
    scores = (v * q).sum(1) / np.sqrt((v * v).sum(1) * (q * q).sum())
    return sorted((-s, i) for s, i in zip(scores, ids) if i != query)[:k]


def test_recall_in_several_blocks(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((30, 24))
    vectors = (centres[rng.integers(0, 30, 3000)] + rng.standard_normal((3000, 24))).astype(np.float32)
    vectors[1000:2000] = vectors[0] + 0.01 * rng.standard_normal((1000, 24))
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for r in nearest(rows, F.col("vec_id") % 50 == 0, block=500, sample=800).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for query, got in found.items():
        want = brute(list(range(3000)), vectors, query, 5)
        assert [rank for rank, _, _ in sorted(got)] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in want} & {i for _, i, _ in got})
    assert hits >= 0.9 * 5 * len(found)


def test_ties_and_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (4, [2.0, 0.0]), (3, [3.0, 0.0]), (5, [0.0, 1.0]), (5, [0.0, 1.0]), (6, None), (7, [0.0, 0.0]), (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [None, 1.0]), (11, [1.0]), (12, []), (None, [1.0, 1.0]), (50, None)]
    found = nearest(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 50 == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 3, 1.0), (0, 2, 4, 1.0), (0, 3, 5, 0.0)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0

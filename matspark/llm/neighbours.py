"""Approximate nearest neighbours by cosine through random projections.

Unit vectors are projected onto a few Gaussian directions. The squared
projected distance of two points, over their squared true distance, follows a
chi-square law, so projected points far away are unlikely to be near. Cells of
a kd-tree over the projections are searched from the nearest outwards, with the
exact measure, until that law makes a missed neighbour improbable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matspark.llm.storage import written

#: Projected dimensions; even, for the closed form of the chi-square law.
DIRECTIONS = 8


def chi_square(x: np.ndarray) -> np.ndarray:
    """The chance that a chi-square variable with DIRECTIONS degrees is below ``x``."""
    half = np.minimum(np.asarray(x, float), 1e6) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2))


def directions(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, DIRECTIONS))


def kd_leaves(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree with at most ``most`` points each."""
    leaves, left = [], [np.arange(len(points))]
    while left:
        rows = left.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        p = points[rows]
        axis = int(np.argmax(p.max(0) - p.min(0)))
        order = np.argpartition(p[:, axis], len(rows) // 2)
        left += [rows[order[len(rows) // 2 :]], rows[order[: len(rows) // 2]]]
    return leaves


def boxes(points: np.ndarray, leaves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([points[r].min(0) for r in leaves]), np.array([points[r].max(0) for r in leaves])


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance from ``point`` to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(-1)


def cosines(vectors: np.ndarray, norms: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors get equal scores wherever they lie."""
    return (vectors * query).sum(1) / (norms * np.sqrt((query * query).sum()))


class Index:
    """A kd-tree over the projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int, leaf: int = 128):
        norms = np.sqrt((vectors * vectors).sum(1))
        points = (vectors / norms[:, None]) @ directions(vectors.shape[1], seed)
        leaves = kd_leaves(points, leaf)
        self.low, self.high = boxes(points, leaves)
        self.leaves = [(ids[r], vectors[r], norms[r]) for r in leaves]
        self.seed = seed

    def search(self, query_id: int, query: np.ndarray, k: int, bound: float, certainty: float) -> list[tuple[float, int]]:
        """The ``k`` best (-cosine, id) found. ``bound`` is a squared distance
        within which ``k`` neighbours are known to lie, here or elsewhere."""
        point = (query / np.sqrt((query * query).sum())) @ directions(len(query), self.seed)
        distance = box_distance(point, self.low, self.high)
        best: list[tuple[float, int]] = []
        for leaf in np.argsort(distance, kind="stable"):
            if distance[leaf] > 0 and chi_square(distance[leaf] / max(bound, 1e-12)) >= certainty:
                break
            ids, vectors, norms = self.leaves[leaf]
            scores = cosines(vectors, norms, query)
            near = np.flatnonzero((scores >= -best[-1][0] if len(best) == k else True) & (ids != query_id))
            if len(near):
                best = sorted([*best, *zip((-scores[near]).tolist(), ids[near].tolist())])[:k]
                if len(best) == k:
                    bound = min(bound, 2 + 2 * best[-1][0])
        return best


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector: str = "embedding",
    certainty: float = 0.98,
    block: int = 8192,
    sample: int = 20_000,
    seed: int = 20,
) -> DataFrame:
    """The ``k`` nearest other rows for each row where ``queries`` holds.

    Returns query_id, rank, vec_id and score, the cosine in double precision;
    ties go to the smaller id. A true neighbour is missed with a chance of about
    1 - ``certainty``. Vectors that are missing, zero, hold missing or
    non-finite numbers, or differ in length from most, take no part, nor do
    rows without an id; repeated rows count once. Every row is indexed; the cells
    are laid out from about ``sample`` rows.
    """
    spark = vectors.sparkSession
    v, number = F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = vectors.select(vectors[f"`{id_column}`"].cast("long").alias("id"), vectors[f"`{vector}`"].alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))
    valid = valid.where("id is not null").where(F.forall(v, number) & F.exists(v, lambda x: x != 0)).distinct()
    rows = written(valid, "vectors")
    lengths = {r[0]: r[1] for r in rows.groupBy(F.size("vector")).count().collect()}
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = max(lengths, key=lambda n: (lengths[n], n))
    count = lengths[size]
    rows = rows.where(F.size("vector") == size)

    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * sample / count).select("id", "vector").toArrow()
    cells = _Cells(drawn, max(1, min(count // block, len(drawn) // 16)), seed)

    @F.arrow_udf("int")
    def cell_of(vs: pa.Array) -> pa.Array:
        return pa.array(cells.of(_matrix(vs)))

    placed = rows.withColumn("cell", cell_of("vector"))
    edges = [f(F.col("point")[i]) for f in (F.min, F.max) for i in range(DIRECTIONS)]

    @F.arrow_udf("array<double>")
    def point_of(vs: pa.Array) -> pa.Array:
        return pa.array(list(cells.points(_matrix(vs))), pa.list_(pa.float64()))

    found = placed.withColumn("point", point_of("vector")).groupBy("cell").agg(F.count("*"), *edges).collect()
    cell = np.array([r[0] for r in found])
    blocks = np.array([-(-r[1] // block) for r in found])
    low, high = np.array([r[2:] for r in found], float).reshape(len(found), 2, DIRECTIONS).transpose(1, 0, 2)
    blocks_of = dict(zip(cell.tolist(), blocks.tolist()))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the blocks that may hold a neighbour."""
        for batch in batches:
            ids, queries_ = batch.column(0).to_numpy(), _matrix(batch.column(1))
            to, source, bounds = [], [], []
            for i, q in enumerate(queries_):
                bound = cells.bound(int(ids[i]), q, k)
                distance = box_distance(cells.points(q[None])[0], low, high)
                for c in np.flatnonzero((distance == 0) | (chi_square(distance / max(bound, 1e-12)) < certainty)):
                    for part in range(blocks[c]):
                        to.append((int(cell[c]), part))
                        source.append(i)
                        bounds.append(bound)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(source, pa.int64())).columns, pa.array(bounds, pa.float64()), pa.array([t[0] for t in to], pa.int32()), pa.array([t[1] for t in to], pa.int32())],
                ["id", "vector", "bound", "cell", "part"],
            )

    kind = rows.schema["vector"].dataType.simpleString()
    visits = written(rows.where("query").select("id", "vector").mapInArrow(route, f"id long, vector {kind}, bound double, cell int, part int"), "visits")
    # a block with many queries is searched by several tasks
    groups = visits.groupBy("cell", "part").agg(F.ceil(F.count("*") / 4096).cast("int").alias("groups"))
    visits = visits.join(groups, ["cell", "part"]).withColumn("nth", F.pmod(F.xxhash64("id"), "groups").cast("int"))

    @F.arrow_udf("int")
    def part_of(c: pa.Array, spread: pa.Array) -> pa.Array:
        parts = np.array([blocks_of[x] for x in c.to_pylist()], np.int64)
        return pa.array((spread.to_numpy() % np.maximum(parts, 1)).astype(np.int32))

    corpus = placed.withColumn("part", part_of("cell", F.xxhash64("id", F.lit(1)))).join(groups, ["cell", "part"])
    corpus = corpus.select("id", "vector", "cell", "part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("nth"))

    def search(block_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(block_rows) and len(query_rows):
            index = Index(block_rows["id"].to_numpy(), _matrix(block_rows["vector"]), seed)
            for i, q, bound in zip(query_rows["id"].to_pylist(), _matrix(query_rows["vector"]), query_rows["bound"].to_pylist()):
                for score, j in index.search(i, q, k, bound, certainty):
                    out["query_id"].append(i)
                    out["vec_id"].append(j)
                    out["score"].append(-score)
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    key = ["cell", "part", "nth"]
    hits = corpus.groupBy(*key).cogroup(visits.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Cells:
    """Cells of a kd-tree laid out from a sample, which also bounds distances."""

    def __init__(self, sample: pa.Table, cells: int, seed: int):
        self.ids, self.vectors = sample["id"].to_numpy()[:2000], _matrix(sample["vector"])[:2000] if len(sample) else np.empty((0, 0))
        self.norms = np.sqrt((self.vectors**2).sum(1))
        self.seed = seed
        #: Axis, value and the numbers of the two sides; a negative number is a cell.
        self.nodes: list[list] = []
        self.count = 0
        self.root = self._divide(self.points(_matrix(sample["vector"])), cells) if len(sample) else -1

    def points(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / np.sqrt((vectors**2).sum(1))[:, None]) @ directions(vectors.shape[1], self.seed)

    def _divide(self, points: np.ndarray, cells: int) -> int:
        if cells < 2 or len(points) < 2:
            self.count += 1
            return -self.count
        axis = int(np.argmax(points.max(0) - points.min(0)))
        value = float(np.quantile(points[:, axis], cells // 2 / cells))
        below = points[:, axis] < value
        node = len(self.nodes)
        self.nodes.append([axis, value])
        self.nodes[node] += [self._divide(points[below], cells // 2), self._divide(points[~below], cells - cells // 2)]
        return node

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        points, found = self.points(vectors), np.empty(len(vectors), np.int32)
        left = [(self.root, np.arange(len(vectors)))]
        while left:
            node, rows = left.pop()
            if node < 0:
                found[rows] = -node
                continue
            axis, value, under, over = self.nodes[node]
            below = points[rows, axis] < value
            left += [(under, rows[below]), (over, rows[~below])]
        return found

    def bound(self, query_id: int, query: np.ndarray, k: int) -> float:
        """A squared distance within which ``k`` sampled vectors lie."""
        scores = cosines(self.vectors, self.norms, query)[self.ids != query_id]
        if len(scores) < k:
            return float("inf")
        return float(max(0.0, 2 - 2 * np.partition(scores, -k)[-k]))

"""Shards of near equal size from ranges of a key.

The key is a hash of the text, so equal texts lie side by side. A sample in
which long texts are more likely gives the borders of many ranges of about the
same number of bytes. Ranges that turn out too full are divided again, and the
pieces are dealt to the shards, the largest first.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matspark.llm.storage import written


def range_borders(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """Keys that cut the weighted sample into ``ranges`` parts of equal weight."""
    if not len(keys):
        return np.empty(0, np.int64)
    order = np.argsort(keys)
    share = np.cumsum(weights[order]) / weights.sum()
    return np.unique(keys[order][np.searchsorted(share, np.arange(1, ranges) / ranges)])


def deal(parts: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Give each piece to the emptiest shard, large ones first.

    A piece has one (piece, part, bytes, rows) or several, which stay together.
    Returns (piece, part, shard, first slot).
    """
    pieces: dict[int, list[tuple[int, int, int, int]]] = {}
    for part in sorted(parts):
        pieces.setdefault(part[0], []).append(part)
    filled, slots, dealt = [(0, s) for s in range(shards)], [0] * shards, []
    for size, piece in sorted((-sum(p[2] for p in parts), piece) for piece, parts in pieces.items()):
        total, shard = filled[0]
        heapq.heapreplace(filled, (total - size, shard))
        for _, part, _, rows in pieces[piece]:
            dealt.append((piece, part, shard, slots[shard]))
            slots[shard] += rows
    return dealt


def balanced_shards(
    docs: DataFrame,
    shards: int = 24,
    id_column: str = "doc_id",
    text: str = "text",
    row_bytes: int = 8,
    ranges_per_shard: int = 32,
    sample_per_range: int = 16,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """The shard and slot of every document, with near equal bytes a shard.

    A document counts its text's UTF-8 bytes plus ``row_bytes``; a missing text
    has none. Equal texts share a shard unless together they fill more than one. The sample has about ``sample_per_range`` rows a range. Rows
    that repeat, or lack an id, get a slot each. An empty table gives no rows.
    """
    content = F.coalesce(docs[f"`{text}`"], F.lit(""))
    rows = written(
        docs.select(
            docs[f"`{id_column}`"].alias("doc_id"),
            (F.octet_length(content) + row_bytes).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("key"),
        ).withColumn("spread", F.xxhash64("doc_id", "key")),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * ranges_per_shard

    chance = F.col("size") * (ranges * sample_per_range / total)
    drawn = rows.where(F.pmod("spread", F.lit(1 << 40)) < chance * (1 << 40))
    sample = drawn.select("key", F.greatest(chance, F.lit(1.0))).collect()
    borders = range_borders(np.array([r[0] for r in sample], np.int64), np.array([r[1] for r in sample]), ranges)

    # texts whose copies don't fit one shard: fewer than there are shards
    most = total / shards
    hot = {r.key: r.bytes for r in rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most).collect()}
    hot_keys = np.array(sorted(hot), np.int64)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        k = keys.to_numpy(zero_copy_only=False)
        found = np.searchsorted(borders, k, "right")
        own = np.searchsorted(hot_keys, k)
        is_hot = (own < len(hot_keys)) & (hot_keys[np.minimum(own, len(hot_keys) - 1)] == k) if len(hot_keys) else np.zeros(len(k), bool)
        # each hot text is a range of its own, behind the others
        return pa.array(np.where(is_hot, ranges + own, found).astype(np.int32))

    ranged = rows.withColumn("range", range_of("key"))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    parts, tasks = (np.ones(ranges + len(hot_keys), np.int64) for _ in range(2))
    for r in sizes:
        parts[r.range] = max(1, round(r.bytes * ranges / total))
        tasks[r.range] = -(-r.rows // rows_per_task)
    first = np.cumsum(parts) - parts

    @F.arrow_udf("int")
    def piece_of(range_: pa.Array, key: pa.Array, spread: pa.Array) -> pa.Array:
        r, k, s = (x.to_numpy(zero_copy_only=False) for x in (range_, key, spread))
        # copies of a hot text part by document, other texts stay whole
        return pa.array((first[r] + np.where(r >= ranges, s, k) % parts[r]).astype(np.int32))

    @F.arrow_udf("int")
    def part_of(range_: pa.Array, spread: pa.Array) -> pa.Array:
        # short texts with very many copies are numbered by many tasks
        r, s = (x.to_numpy(zero_copy_only=False) for x in (range_, spread))
        return pa.array(((s >> 20) % tasks[r]).astype(np.int32))

    pieces = ranged.withColumns({"piece": piece_of("range", "key", "spread"), "part": part_of("range", "spread")})
    filled = pieces.groupBy("piece", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    dealt = deal([(r.piece, r.part, r.bytes, r.rows) for r in filled], shards)
    # a few times the number of ranges, and one row for each of rows_per_task rows
    places = docs.sparkSession.createDataFrame(dealt, "piece int, part int, shard int, first_slot long")
    within = Window.partitionBy("piece", "part").orderBy("key", "doc_id")
    return (
        pieces.withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(places), ["piece", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth")).alias("slot"))
    )

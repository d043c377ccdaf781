"""Groups of near equal texts by weighted MinHash.

A text is the multiset of its runs of five words. Darts, placed by hashing, hit
each run as often as its weight allows; for each coordinate of the signature the
earliest dart counts. Two texts then agree in a coordinate with a chance equal
to their weighted Jaccard similarity. Texts that agree in a whole band of
coordinates are compared, and similar ones joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matspark.llm.storage import written

COORDINATES = 512
BANDS, BAND_SIZE = 24, 5
#: Texts of a bucket that are compared with each other in one go.
TOGETHER = 1000
#: Darts that leave a coordinate empty with a chance of about one in seven texts.
DARTS = int(COORDINATES * (np.log(COORDINATES) + 2))
#: The chance of at most 0, 1, 2, ... darts in a cell of area one.
POISSON = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))


def mixed(x: np.ndarray, step: np.ndarray | int = 0) -> np.ndarray:
    """A well spread 64-bit hash of ``x`` and ``step``."""
    with np.errstate(over="ignore"):
        x = x + np.asarray(step).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def runs_of_words(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of ``size`` words; the nth copy of a run
    in a text has a hash of its own. A text of fewer words is one run."""
    import xxhash

    words = [t.lower().encode().split() for t in texts]
    counts = np.array([len(w) for w in words])
    flat = np.empty(int(counts.sum()), object)
    flat[:] = [w for ws in words for w in ws]
    if not len(flat):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    codes, levels = pd.factorize(flat)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in levels], np.uint64)[codes]
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.flatnonzero(place < np.maximum(counts - size + 1, 1)[text])
    run = np.zeros(len(start), np.uint64)
    for i in range(size):
        inside = place[start] + i < counts[text[start]]
        run = np.where(inside, mixed(run ^ hashes[np.minimum(start + i, len(flat) - 1)]), run)
    order = np.lexsort((run, text[start]))
    text, run = text[start][order], run[order]
    new = np.r_[True, (run[1:] != run[:-1]) | (text[1:] != text[:-1])]
    at = np.arange(len(run))
    return text, mixed(run, at - np.maximum.accumulate(np.where(new, at, 0)))


def signatures(texts: list[str], size: int = 5) -> np.ndarray:
    """One row of COORDINATES darts for each text; all ones for a text without words.

    Each unit of weight is a strip of cells of area one, and each cell holds one
    dart on average. Strips are read cell by cell until every coordinate is hit.
    """
    text, run = runs_of_words(texts, size)
    found = np.full(len(texts) * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    weight = np.bincount(text, minlength=len(texts))
    read = np.zeros(len(texts), np.int64)
    open_ = weight > 0
    while open_.any():
        cells = np.where(open_, -(-DARTS // np.maximum(weight, 1)), 0)
        copies = cells[text]
        t, r = np.repeat(text, copies), np.repeat(run, copies)
        cell = np.arange(len(t)) - np.repeat(np.cumsum(copies) - copies, copies) + read[t]
        seed = mixed(r, cell + 1)
        darts = np.searchsorted(POISSON, (seed >> np.uint64(11)) * 2.0**-53)
        t, cell, seed, darts_of = np.repeat(t, darts), np.repeat(cell, darts), np.repeat(seed, darts), np.repeat(np.cumsum(darts) - darts, darts)
        dart = mixed(seed, np.arange(len(t)) - darts_of + 1)
        # ordered by cell, then by place in it; the low bits tell darts apart
        value = (cell.astype(np.uint64) << np.uint64(48)) | (dart >> np.uint64(16))
        np.minimum.at(found, t * COORDINATES + (mixed(dart) % np.uint64(COORDINATES)).astype(np.int64), value)
        read += cells
        open_ &= (found.reshape(len(texts), -1) == np.iinfo(np.uint64).max).any(1)
    return found.reshape(len(texts), COORDINATES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each row."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for i in range(BAND_SIZE):
        keys = mixed(keys ^ signature[:, i : BANDS * BAND_SIZE : BAND_SIZE])
    return keys.view(np.int64)


def similar_pairs(prints: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A spanning forest over the rows of ``prints`` whose agreement is ``least`` or more.

    Grown by always taking the most similar row next, so rows stay connected
    exactly if a chain of similar rows links them. Returns the two ends of each
    link, and the first row of each tree.
    """
    n = len(prints)
    best, parent, left = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, bool)
    ends, roots, now = [], [], 0
    for _ in range(n):
        now = int(np.argmax(np.where(left, best, -2.0)))
        left[now] = False
        if best[now] >= least:
            ends.append((parent[now], now))
        else:
            roots.append(now)
        # one byte a coordinate agrees by chance once in 256
        agree = ((prints == prints[now]).mean(1) - 1 / 256) / (1 - 1 / 256)
        closer = agree > best
        best, parent = np.where(closer, agree, best), np.where(closer, now, parent)
    a, b = np.array(ends, np.int64).reshape(-1, 2).T
    return a, b, np.array(roots, np.int64)


def _links(members: DataFrame, least: float) -> DataFrame:
    """Links (a, b) in each group of (bucket, part), and (a, null) for each tree's first text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_last(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = table if rest is None else pa.concat_tables([rest, table])
                if len(rest) < 5000:
                    continue
            if rest is None or not len(rest):
                continue
            bucket, part = rest["bucket"].to_numpy(), rest["part"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])])
            # the last group may go on in the next batch
            until = len(starts) if batch is None else len(starts) - 1
            stops = np.r_[starts[1:], len(rest)]
            node = rest["node"].to_numpy()
            prints = np.frombuffer(b"".join(rest["prints"].to_pylist()), np.uint8).reshape(len(rest), -1)
            links: list[tuple[np.ndarray, np.ndarray]] = []
            for start, stop in zip(starts[:until], stops[:until]):
                a, b, roots = similar_pairs(prints[start:stop], least)
                links += [(start + a, start + b), (start + roots, np.full(len(roots), -1))]
            if until:
                a, b = (np.concatenate([x[i] for x in links]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(bucket[a]), pa.array(node[a]), pa.array(node[b], mask=b < 0)], ["bucket", "a", "b"])
                rest = rest.slice(int(stops[until - 1]))

    sorted_ = members.select("bucket", "part", "node", "prints").repartition("bucket", "part").sortWithinPartitions("bucket", "part", "node")
    return written(sorted_.mapInArrow(compare, "bucket long, a long, b long"), "links")


def _and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not its group's smallest.

    Alternates two steps until nothing changes: link each node's larger
    neighbours, then its smaller ones, to the smallest of them.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        moved = small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = written(moved.union(least.select("a", "low")).distinct(), "edges")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = 0.8, words: int = 5) -> DataFrame:
    """The group of every document: (doc_id, group_id), one row for each row of ``docs``.

    Documents are linked if the runs of ``words`` words in their texts, case
    aside, have a weighted Jaccard similarity of ``similarity`` or more, as
    estimated from COORDINATES coordinates. ``group_id`` is the smallest id that
    a chain of links reaches, so a document without near copies has its own.
    Texts without words, missing ones included, are copies of each other. Repeated
    rows get the same group, as do texts whose smallest id is the same. Rows
    without an id are grouped too; a text that has no id at all goes by a negative
    number made from its words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for start in range(0, len(batch), 200):
                some = batch.slice(start, 200)
                texts = [t or "" for t in some.column(1).to_pylist()]
                found = signatures(texts, words)
                keys = band_keys(found)
                same = [xxhash.xxh3_128_digest(b" ".join(t.lower().encode().split())) for t in texts]
                prints = mixed(found).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(same, pa.binary()), pa.array(list(keys), pa.list_(pa.int64())), pa.array([p.tobytes() for p in prints], pa.binary())],
                    ["doc_id", "same", "buckets", "prints"],
                )

    rows = docs.select(docs[f"`{id_column}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    signed = written(rows.mapInArrow(sign, "doc_id long, same binary, buckets array<long>, prints binary"), "signatures")
    # equal texts are one node, named by their smallest id
    nodes = signed.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"), F.first("prints").alias("prints"))
    own = F.coalesce("doc_id", -1 - F.shiftrightunsigned(F.xxhash64("same"), 1))
    nodes = written(nodes.select("same", own.alias("node"), "buckets", "prints"), "nodes")

    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(sizes, "bucket").join(nodes.select("node", "prints"), "node")
    large = members.where(F.col("n") > TOGETHER).select("bucket", "node")
    found, size = [], None
    while True:
        parts = F.ceil(F.col("n") / TOGETHER)
        members = members.withColumn("part", F.pmod(F.xxhash64("node", "bucket", F.lit(len(found))), parts).cast("long"))
        links = _links(members, similarity)
        found.append(links.where("b is not null").select("a", "b"))
        # large buckets were compared in parts; the first text of each tree goes on to meet the others
        firsts = links.where("b is null").join(sizes.where(F.col("n") > TOGETHER).select("bucket"), "bucket").select("bucket", F.col("a").alias("node"))
        sizes = firsts.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        last, size = size, sizes.agg(F.sum("n")).first()[0]
        if not size or last and size > last / 2:
            break
        members = firsts.join(sizes, "bucket").join(nodes.select("node", "prints"), "node")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    roots = components(links)
    if last or size:
        # first texts can be unlike where others of their trees are similar
        more = _links_across(large.join(roots, "node", "left"), nodes, similarity)
        roots = components(roots.toDF("a", "b").union(more))
    return (
        signed.select("doc_id", "same").join(nodes.select("same", "node"), "same")
        .join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("group_id"))
    )


def _links_across(members: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between texts of one bucket that are not yet in one group.

    Every text outside the bucket's largest group meets all texts of the bucket.
    Texts within that group need no further link, so a bucket that is one group
    costs nothing.
    """
    members = members.select("bucket", "node", F.coalesce("root", "node").alias("root"))
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    buckets = groups.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n")).where("n > most.n")
    parts = lambda n: F.ceil(n / (TOGETHER // 2))
    buckets = buckets.select("bucket", F.col("most.root").alias("largest"), parts(F.col("n") - F.col("most.n")).alias("outside"), parts(F.col("most.n")).alias("inside"))
    inside, count = F.col("root") == F.col("largest"), F.col("outside") + F.col("inside")
    # parts of the largest group are numbered behind the others, and do not meet each other
    own = F.when(inside, F.col("outside") + F.pmod(F.xxhash64("node"), "inside")).otherwise(F.pmod(F.xxhash64("node"), "outside"))
    met = F.when(inside, F.col("outside")).otherwise(count)
    dealt = members.join(buckets, "bucket").select("bucket", "node", own.alias("own"), count.alias("count"), F.explode(F.sequence(F.lit(0).cast("long"), met - 1)).alias("other"))
    pairs = dealt.select("bucket", "node", (F.least("own", "other") * F.col("count") + F.greatest("own", "other")).alias("part"))
    return _links(pairs.join(nodes.select("node", "prints"), "node"), least).where("b is not null").select("a", "b")

"""The tree of conversation beginnings that a corpus shares.

Every distinct sequence of first turns is a node. Conversations are dealt to shards
by ranges of their ids. Within a shard, each (position, turn) has a bitmap of the
conversations with that turn there. Walking down from the root, the bitmap of a node
is intersected with those of the turns that come next, which gives its children, and
counting bits gives their sizes. The nodes of all shards then meet by a hash of their
turns: one row a shard and node, however many conversations share it.

Sums over subtrees need no walk over the joined tree. Each node counts in the shard
of its smallest conversation alone, where all nodes above it are known too.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matspark.llm.storage import written

NODE = "shard bigint, node int, parent int, key binary, depth bigint, words bigint, n bigint, smallest bigint, n_ends bigint, ends binary"
SHARE = "key binary, shard bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends binary"
_WORD = r"[^\x20\x09-\x0D]+"


def gathered(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row a conversation, from one row a turn: its id and ``turns``, an array of (role, text).

    Turns are ordered by ``turn``, missing ones first, then by role and text. Missing
    roles and texts become empty; repeated rows stay. Rows without an id are left
    out, because nothing tells their conversations apart.
    """
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    # a missing number is sorted before all others
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", text("role"), text("text"))
    rows = turns.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _walk(ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> Iterator[tuple]:
    """Nodes of one shard, parents first: parent, key, depth, words, n, smallest id, ends."""
    has_turn, has_length = defaultdict(int), defaultdict(int)
    for i, sequence in enumerate(turns):
        for place in enumerate(sequence):
            has_turn[place] |= 1 << i
        has_length[len(sequence)] |= 1 << i
    waiting, number = [(-1, b"", 0, 0, (1 << len(ids)) - 1)], 0
    while waiting:
        parent, key, depth, last_words, members = waiting.pop()
        first = (members & -members).bit_length() - 1
        ending = members & has_length[depth]
        yield parent, key, depth, last_words, members.bit_count(), ids[first], [ids[i] for i in _bits(ending)]
        left = members ^ ending
        while left:
            i = (left & -left).bit_length() - 1
            turn = turns[i][depth]
            child = left & has_turn[depth, turn]
            left ^= child
            waiting.append((number, hashlib.blake2b(key + turn, digest_size=16).digest(), depth + 1, words[i][depth], child))
        number += 1


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def _shard_nodes(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    nodes = list(_walk(*(rows[c].to_pylist() for c in ("id", "turns", "words"))))
    parent, key, depth, words, n, smallest, ends = zip(*nodes)
    return pa.table({
        "shard": pa.repeat(rows["shard"][0], len(nodes)), "node": pa.array(range(len(nodes)), pa.int32()), "parent": pa.array(parent, pa.int32()),
        "key": pa.array(key, pa.binary()), "depth": depth, "words": words, "n": n, "smallest": smallest, "n_ends": [len(e) for e in ends],
        "ends": pa.array([",".join(map(str, e)).encode() for e in ends], pa.binary()),
    })


def _shard_sums(rows: pa.Table) -> pa.Table:
    """What this shard adds to each of its nodes."""
    rows = rows.sort_by("node")
    parent, mine = rows["parent"].to_numpy(), rows["mine"].to_numpy().astype(np.int64)
    child, leaf = np.zeros(len(parent), np.int64), mine * (rows["all_ends"].to_numpy() == rows["all_n"].to_numpy())
    saved = mine * (rows["all_n"].to_numpy() - 1) * rows["words"].to_numpy()
    np.add.at(child, parent[1:], mine[1:])
    leaf, saved, parents = leaf.tolist(), saved.tolist(), parent.tolist()
    for node in range(len(parents) - 1, 0, -1):  # children stand behind their parents
        leaf[parents[node]] += leaf[node]
        saved[parents[node]] += saved[node]
    smallest = rows["first"].to_numpy()
    above = pa.array(smallest[parent], mask=parent < 0)
    return pa.table({
        "key": rows["key"], "shard": rows["shard"], "conv_id": smallest, "depth": rows["depth"], "parent_conv_id": above,
        "n_convs": rows["all_n"], "n_children": child, "n_leaves": leaf, "saved_tokens": saved, "ends": rows["ends"],
    })


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each node, which stand together in the order of their shards.

    Ids that end at a node are hashed as they pass and never held together.
    """
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    now, row, digest, some = None, None, None, False
    for batch in batches:
        done = []
        for key, _, conv, depth, above, n, children, leaves, saved, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if key != now:
                if row:
                    done.append((*row, digest.hexdigest()))
                now, row, digest, some = key, [conv, depth, above, n, 0, 0, 0], hashlib.sha256(), False
            row[4] += children
            row[5] += leaves
            row[6] += saved
            if ends:
                digest.update(b"," + ends if some else ends)
                some = True
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i == 7 else pa.int64()) for i, c in enumerate(zip(*done))], names)
    if row:
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.string() if i == 7 else pa.int64()) for i, v in enumerate([*row, digest.hexdigest()])], names)


def prefix_tree(conversations: DataFrame, id_column: str = "conv_id", turns: str = "turns", shard_ids: int = 2048) -> DataFrame:
    """All nodes of the tree of beginnings, from the root without a turn.

    ``turns`` is an array of (role, text). Returns for each node the smallest
    ``conv_id`` with this beginning, its ``depth`` in turns, the smallest id of the node
    above, the number of conversations, children and childless nodes below (or itself),
    ``saved_tokens``, the words that needn't be read again if every shared turn of the
    subtree is read once, and ``ends_sha256`` over the ids of conversations that end here,
    in ascending order with commas between them.

    Missing turns count as none, missing roles and texts as empty; rows that repeat an id
    count each; rows without an id are left out; an empty table gives no rows. One
    shard holds the turns of up to ``shard_ids`` ids, 24 bytes a turn.
    """
    said = F.coalesce(conversations[f"`{turns}`"], F.array().cast(conversations.schema[turns].dataType))
    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    # the length of the role tells where the text begins
    digest = lambda t: F.unhex(F.md5(F.concat_ws(":", F.length(text(t, "role")), F.concat(text(t, "role"), text(t, "text"))).cast("binary")))
    rows = conversations.where(F.col(id_column).isNotNull()).select(
        F.floor(F.col(id_column) / shard_ids).cast("long").alias("shard"), F.col(id_column).cast("long").alias("id"),
        F.transform(said, digest).alias("turns"), F.transform(said, lambda t: F.regexp_count(text(t, "text"), F.lit(_WORD))).alias("words"),
    )
    nodes = written(rows.groupBy("shard").applyInArrow(_shard_nodes, NODE), "beginnings")
    # a node has at most one row a shard
    node = Window.partitionBy("key")
    everywhere = nodes.select(
        "shard", "node", "parent", "key", "depth", "words", "ends", F.sum("n").over(node).alias("all_n"), F.sum("n_ends").over(node).alias("all_ends"),
        F.min("smallest").over(node).alias("first"), (F.col("smallest") == F.min("smallest").over(node)).alias("mine"),
    )
    shares = everywhere.groupBy("shard").applyInArrow(_shard_sums, SHARE)
    result = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
    return shares.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_joined, result)

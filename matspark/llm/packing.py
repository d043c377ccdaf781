"""Packing documents into training sequences of equal length.

All documents, one after the other, form one long row of tokens that is cut
every ``length`` tokens. A first pass tokenizes and counts; the running sum of
the partitions' totals tells where each partition starts in the long row; a
second pass cuts, and records where each piece lies.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matspark.llm.storage import written

#: How byte-level BPE splits a text before it merges; no token spans two parts.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that a vocabulary file writes as the character of the same number.
WRITTEN_AS_IS = [*range(33, 127), *range(161, 173), *range(174, 256)]


class ByteTokenizer:
    """Token ids of whole texts by the byte-level BPE vocabulary in a tokenizer file.

    The ids are those of the file's own library without added special tokens; this
    encoder only needs less time. Special tokens written in a text get their own id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids must follow the order of merges")
        others = sorted(set(range(256)).difference(WRITTEN_AS_IS))
        byte_of = {chr(b): b for b in WRITTEN_AS_IS} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)
        self.kind = np.dtype("<u2" if self.encoding.n_vocab <= 1 << 16 else "<u4")

    def encode(self, text: str) -> bytes:
        """The ids as packed integers of type ``kind``."""
        return np.array(self.encoding.encode(text, allowed_special="all"), self.kind).tobytes()


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """First pass: the packed token ids of each document, closed by ``end_id``.

    ``part`` is the partition and ``before`` the tokens before the document in
    it. The result is stored, so these places hold for every later pass.
    """
    key = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens, part, before = byte_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], tokens.kind).tobytes()
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                ids = [tokens.encode(t or "") + end for t in some.column(1).to_pylist()]
                counts = np.array([len(x) // tokens.kind.itemsize for x in ids], np.int64)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "before", "doc_tokens", "ids"],
                )

    rows = docs.select(docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text}`"].alias("text"))
    return written(rows.mapInArrow(encode, f"doc_id {key}, part int, before bigint, doc_tokens bigint, ids binary"), "tokens")


def pack(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    Returns one row for each piece of a document: ``start`` and ``length`` in the
    document, its ``tokens`` as little-endian unsigned 32-bit ids, ``doc_tokens``
    of the whole document, and the piece's ``sequence_id`` and ``offset``. Every sequence but the last is full.
    Missing and empty texts give the end token alone; repeated rows and rows
    without an id are packed like others; an empty table gives no rows.
    """
    ids = tokenized(docs, tokenizer, end_id, id_column, text)
    key = ids.schema["doc_id"].dataType.simpleString()
    # one total for each partition of the input
    totals = {r.part: r.n for r in ids.groupBy("part").agg(F.sum("doc_tokens").alias("n")).collect()}
    first = np.zeros(max(totals, default=0) + 2, np.int64)
    for part, n in totals.items():
        first[part + 1] = n
    first = np.cumsum(first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = byte_tokenizer(tokenizer).kind
        for batch in batches:
            part, before, counts = (batch.column(i).to_numpy() for i in (1, 2, 3))
            at = first[part] + before
            pieces = (at + counts - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(at)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[doc] // length + nth
            start = np.maximum(sequence * length - at[doc], 0)
            end = np.minimum((sequence + 1) * length - at[doc], counts[doc])
            packed = [x.as_py() for x in batch.column(4)]
            tokens = [np.frombuffer(packed[d], kind)[s:e].astype("<u4").tobytes() for d, s, e in zip(doc, start, end)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(end - start), pa.array(tokens, pa.binary()),
                 pa.array(counts[doc]), pa.array(sequence), pa.array(at[doc] + start - sequence * length)],
                ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
            )

    return ids.mapInArrow(
        cut, f"doc_id {key}, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )

"""SentencePiece encoding and decoding with shared work between words.

No piece spans the border of two words, so each distinct word is cut into
pieces once. The words are taken in sorted order, which is a depth-first walk
through their prefix tree: the best scores of a prefix stay valid for every
word that begins with it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from matspark.session import ship_package

MARK = "▁"
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: Words whose pieces a worker remembers.
REMEMBERED = 300_000
#: Texts that are encoded or decoded in one go.
TEXTS_AT_ONCE = 500
UNKNOWN_PENALTY = 10.0
#: Stands for a missing id: the last, empty entry of a model's output.
NO_PIECE = -1


class PieceModel:
    """Pieces and scores of a model file, with encoding by the best total score."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [0] * 256
        self.output: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(BYTE.fullmatch(piece)[1], 16)
                self.bytes[value] = i
                self.output.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.output.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.output.append(piece.replace(MARK, " ").encode())
        self.output.append(b"")  # at NO_PIECE
        #: Every ending of a piece, with the score of those that are pieces themselves.
        self.endings = {p[i:]: self.scores.get(p[i:]) for p in self.ids for i in range(len(p))}
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}
        # a word has the marks of the spaces before it; a character that no longer piece holds stands alone
        inner = "".join(map(re.escape, sorted({c for p in self.ids if len(p) > 1 for c in p} - {MARK})))
        self.word = re.compile(f"{MARK}+[{inner}]*|[{inner}]+|[^{inner}{MARK}]")

    def cut(self, words: list[str]) -> dict[str, list[int]]:
        """The piece ids of each word; ``words`` must be sorted."""
        scores, endings = self.scores, self.endings.get
        best, start, found, last = [0.0], [0], {}, ""
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], start[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # back from the end, as long as some piece ends in what has been read
                top, at = float("-inf"), end - 1
                for s in range(end - 1, -1, -1):
                    score = endings(word[s:end], False)
                    if score is False:
                        break
                    if score is not None and best[s] + score >= top:
                        top, at = best[s] + score, s
                # a character that is no piece can still be given as bytes
                if word[end - 1] not in scores and best[end - 1] + self.unknown > top:
                    top, at = best[end - 1] + self.unknown, end - 1
                best.append(top)
                start.append(at)
            ids, end = [], len(word)
            while end:
                piece = word[start[end] : end]
                known = self.ids.get(piece)
                ids += [known] if known is not None else [self.bytes[b] for b in reversed(piece.encode())]
                end = start[end]
            found[word] = ids[::-1]
            last = word
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # a space, and the start of a text, become marks
        words = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted({w for ws in words for w in ws}.difference(self.known))
        self.known.update((w, array("i", ids).tobytes()) for w, ids in self.cut(new).items())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in words]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def _with_column(docs: DataFrame, column: str, into: str, kind: DataType, work: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Add ``into``, or replace it, with what ``work`` makes of ``column``."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    # the column goes first and under a name of its own, whatever the others are called
    rows = docs.select(docs[f"`{column}`"].alias("__in"), *[docs[f"`{c}`"] for c in kept])
    schema = StructType([StructField(into, kind), *rows.schema.fields[1:]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([work(some.column(0)), *some.columns[1:]], [into, *some.schema.names[1:]])

    done = rows.mapInArrow(add, schema)
    order = docs.columns if into in docs.columns else [*kept, into]
    return done.select(*[F.col(f"`{c}`") for c in order])


def encode_texts(docs: DataFrame, model: str, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add the array column ``into`` with the piece ids of each text.

    A missing or empty text has no pieces. Characters that the model lacks are
    given as bytes, so decoding returns each text unchanged, except that a
    space mark in it (U+2581) comes back as a space. All rows are kept; an
    existing column ``into`` is replaced.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(piece_model(model).encode([t or "" for t in texts.to_pylist()]), pa.list_(pa.int32()))

    return _with_column(docs, text, into, ArrayType(IntegerType()), encode)


def decode_texts(encoded: DataFrame, model: str, pieces: str = "pieces", into: str = "text") -> DataFrame:
    """Add the column ``into`` with the text that ``pieces`` stand for.

    A missing list gives the empty text, and a missing id adds nothing.
    """

    def decode(lists: pa.Array) -> pa.Array:
        decode_one = piece_model(model).decode
        # one flat list of ids for all texts; turning each text's list into Python objects takes four times as long
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_pylist()
        ids = pc.fill_null(lists.flatten(), NO_PIECE).to_numpy().tolist()
        ends = list(accumulate(lengths))
        return pa.array([decode_one(ids[end - n : end]) for n, end in zip(lengths, ends)], pa.string())

    return _with_column(encoded, pieces, into, StringType(), decode)

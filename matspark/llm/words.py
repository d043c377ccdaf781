"""Words of many texts at once, as numbers.

A batch of texts is read as one run of bytes, so that finding, lower-casing and
numbering its words takes no Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD, SPACE, BREAK = 0, 1, 2


@dataclass(frozen=True)
class Words:
    """All words of a batch in order, A to Z in lower case."""

    distinct: pa.Array
    #: For each word its place in ``distinct``.
    ids: np.ndarray
    #: For each word its text.
    text: np.ndarray
    #: For each word the piece it stands in; a break or the end of a text ends one.
    piece: np.ndarray


def read_words(texts: pa.Array, spaces: bytes, breaks: bytes = b"") -> Words:
    """Split ``texts`` into words at the bytes of ``spaces`` and ``breaks``.

    One of them must hold the line feed. Missing texts have no words.
    """
    kinds, lower = np.zeros(256, np.uint8), np.arange(256, dtype=np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = SPACE, BREAK
    lower[65:91] += 32
    lower[kinds != WORD] = 32
    # a line feed behind each text keeps words of two texts apart
    large = lambda value: pa.scalar(value, pa.large_binary())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), b""), large(b"\n"), large(b""))
    borders = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1] if len(closed) else np.zeros(1, np.int64)
    data = np.frombuffer(closed.buffers()[2] or b"", np.uint8)[borders[0] : borders[-1]]
    kind = kinds[data]
    inside = kind == WORD
    behind = np.concatenate([[False], inside[:-1]])
    starts, ends = np.flatnonzero(inside & ~behind), np.flatnonzero(~inside & behind)
    # each word with the one byte behind it, which is a space now
    offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    packed = lower[data[inside | behind]]
    numbered = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]).dictionary_encode()
    # the distinct words without that byte
    offsets = np.frombuffer(numbered.dictionary.buffers()[1], np.int64)[: len(numbered.dictionary) + 1]
    letters = np.frombuffer(numbered.dictionary.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    offsets = (offsets - np.arange(len(offsets))).astype(np.int32)
    distinct = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters[letters != 32])])
    text = np.searchsorted(borders[1:] - borders[0], starts, "right")
    piece = np.cumsum(kind == BREAK, dtype=np.int64)[starts] + text
    return Words(distinct, numbered.indices.to_numpy(), text, piece)


def word_codes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """64 bits that stand for each word."""
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words.to_numpy(zero_copy_only=False)], np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit code; two codes never become one."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def followed(codes: np.ndarray, next_codes: np.ndarray) -> np.ndarray:
    """The code of each phrase with one more word behind it."""
    return mixed(codes * np.uint64(3) + next_codes)


def in_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Join small batches, and cut large ones, to tables of about ``size`` bytes."""
    waiting, held = [], 0
    for batch in batches:
        step = max(1, len(batch) * size // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            waiting.append(part)
            held += part.nbytes
            if held >= size:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, held = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()

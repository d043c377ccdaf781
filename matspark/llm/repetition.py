"""Quality rules: texts that mostly repeat themselves.

Words are the units. A suffix array over the words of many texts at once
brings equal passages together; the longest common prefix of neighbouring
suffixes tells how far each repeat reaches. The spans of all maximal repeats
are united, which gives the share of the text that is said more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matspark.session import ship_package

GAPS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Words that go through one suffix array together; a longer text gets its own.
WORDS_AT_ONCE = 200_000
TEXTS_AT_ONCE = 400

STATS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("passage_chars", pa.int64()),
        ("longest_passage", pa.int64()),
    ]
)
STATS_DDL = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,passage_chars:bigint,longest_passage:bigint>"
)


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``tokens`` and the longest common prefix of each
    suffix with the one before it (0 for the first).

    Prefix doubling: ranks by the first 1, 2, 4, ... tokens, where each pass
    sorts only suffixes that still share their rank with another one.
    """
    n = len(tokens)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    active = np.argsort(tokens, kind="stable")
    rank = np.zeros(n, np.int64)
    keys = tokens[active]
    levels: list[np.ndarray] = []
    width = 0
    while True:
        at = np.arange(len(active))
        new = np.r_[True, keys[1:] != keys[:-1]]
        old = np.r_[True, rank[active[1:]] != rank[active[:-1]]]
        shift = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(old, at, 0))
        rank = rank.copy()
        rank[active] += shift
        levels.append(rank)
        shared = ~(new & np.r_[new[1:], True])
        active = active[shared]
        if not len(active):
            break
        width = 1 << (len(levels) - 1)
        after = active + width
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[active] * (n + 1) + follow
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = np.zeros(n, np.int64)
    pairs = 1 + np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    left, right = suffixes[pairs - 1], suffixes[pairs]
    reach = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + reach, right + reach
        inside = np.maximum(a, b) < n
        same = levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)]
        reach += np.where(inside & same, 1 << k, 0)
    common[pairs] = reach
    return suffixes, common


def repeat_lengths(tokens: np.ndarray) -> np.ndarray:
    """For each position, the longest passage from there that also starts elsewhere.

    That is the depth of the innermost common-prefix interval the suffix lies in.
    """
    suffixes, common = suffix_array(tokens)
    lengths = np.zeros(len(tokens), np.int64)
    lengths[suffixes] = np.maximum(common, np.r_[common[1:], 0] if len(common) else common)
    return lengths


def covered(lengths: np.ndarray, at_least: int) -> np.ndarray:
    """Which tokens lie in a repeated passage of ``at_least`` tokens or more."""
    starts = np.flatnonzero(lengths >= at_least)
    edges = np.zeros(len(lengths) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + lengths[starts], 1)
    return np.cumsum(edges[:-1]) > 0


def _line_repeats(data: bytes) -> int:
    lines = data.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    seen: set[bytes] = set()
    repeats = 0
    for line in lines:
        if line in seen:
            repeats += bool(line.strip(GAPS))
        seen.add(line)
    return repeats


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > WORDS_AT_ONCE:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield slice(start, len(sizes))


def text_stats(texts: list[str | None], passage_words: int) -> dict[str, np.ndarray]:
    """The figures of STATS for each text; a missing text counts as empty."""
    datas = [(t or "").encode() for t in texts]
    words = [d.split() for d in datas]
    out = {f.name: np.zeros(len(texts), np.int64) for f in STATS}
    out["n_words"][:] = [len(w) for w in words]
    for i, (text, data) in enumerate(zip(texts, datas)):
        out["word_chars"][i] = len(text or "") - len(data) + len(data.translate(None, GAPS))
        out["n_symbols"][i] = len(data) - len(data.translate(None, SYMBOLS))
        out["n_dup_lines"][i] = _line_repeats(data)
    for group in _groups(out["n_words"]):
        sizes = out["n_words"][group]
        flat = np.empty(int(sizes.sum()), object)
        flat[:] = [w for ws in words[group] for w in ws]
        if not len(flat):
            continue
        codes, levels = pd.factorize(flat)
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        # a text's number is part of the token, so no passage spans two texts
        lengths = repeat_lengths(text_of * len(levels) + codes)
        passages = covered(lengths, passage_words)
        chars = np.fromiter((len(w) - sum(b & 0xC0 == 0x80 for b in w) if not w.isascii() else len(w) for w in levels), np.int64)
        count = lambda weights: np.bincount(text_of, weights, len(sizes)).astype(np.int64)
        out["n_repeat_words"][group] = count(covered(lengths, 3))
        out["passage_chars"][group] = count(np.where(passages, chars[codes], 0))
        longest = np.zeros(len(sizes), np.int64)
        np.maximum.at(longest, text_of, lengths)
        out["longest_passage"][group] = longest
    return out


def repetition_stats(text: Column, passage_words: int = 10) -> Column:
    """A struct of word, symbol, line and repeat figures for each text.

    ``passage_chars`` counts the word characters in passages of at least
    ``passage_words`` words that occur twice or more in the text, first
    occurrence included; ``longest_passage`` is the longest repeat in words.
    """

    @F.arrow_udf(STATS_DDL)
    def stats(texts: pa.Array) -> pa.Array:
        # a few texts at a time: split into words they take many times their size
        parts = [text_stats(texts.slice(i, TEXTS_AT_ONCE).to_pylist(), passage_words) for i in range(0, max(len(texts), 1), TEXTS_AT_ONCE)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[f.name] for p in parts])) for f in STATS], fields=list(STATS))

    return stats.asNondeterministic()(text)


def judge_repetition(
    docs: DataFrame,
    text: str = "text",
    into: str = "quality",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_passage_share: float = 0.5,
    max_passage_words: int = 100,
) -> DataFrame:
    """Add one struct column ``into`` with the figures, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or with
    more than ``max_repeat_share`` of them in repeated three-word windows. It
    is also rejected if repeated passages hold more than ``max_passage_share``
    of its word characters, or one repeat is longer than ``max_passage_words``.
    Missing and empty texts have no words and fail. Every row is kept, repeated
    rows are judged alike, and an existing column ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    s = F.col("`__stats`")
    failed = (s.n_words < min_words) | (s.n_repeat_words > max_repeat_share * s.n_words)
    repeats = (s.passage_chars > max_passage_share * s.word_chars) | (s.longest_passage > max_passage_words)
    figures = [s[f.name].alias(f.name) for f in STATS]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()]
    return docs.withColumn("__stats", repetition_stats(docs[f"`{text}`"])).select(
        *kept, F.struct(*figures, failed.alias("base_failed"), (~failed & ~repeats).alias("kept")).alias(into)
    )

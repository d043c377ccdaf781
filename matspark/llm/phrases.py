"""Phrases whose words stand together more often than chance would have it.

Phrases are counted by dynamic itemset counting. The documents are dealt to a few
shards, which are scanned in turn, over and over. Single words are counted from
the first scan on. As soon as both phrases that a longer one consists of, without
its last and without its first word, have reached the threshold, the longer one is
counted too, from the next scan on, until it has seen every shard once. So long
phrases start before short ones are done, and counts are exact.

While they are counted, phrases are 64-bit hashes; the frequent ones are written out
by a last scan. It begins with few documents and goes on to the others for phrases
that it hasn't met yet, so that most are written out few times.

When a phrase reached the threshold is kept in a table of fixed size with a cell for
each hash. Phrases that share a cell share the earlier scan: some rare phrases are
then counted needlessly, but each still over exactly one cycle.

Counts travel in packed form, as sorted hashes of one range in one row. That takes
about half the bytes of a row for each phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matspark.llm.storage import passing_folder, written
from matspark.llm.words import Words, followed, in_chunks, read_words, word_codes

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
NEVER = 255
CHUNK_BYTES = 2 << 20
#: Counts that a task joins before it passes them on.
HELD_COUNTS = 1 << 20
#: Each range of hashes has the phrases of about so much text.
RANGE_BYTES = 8 << 20
#: Of this many slices of the documents, those up to each border are searched for names in turn.
SLICES, BORDERS = 16, [1, 4, 16]
PACKED = "part int, words int, start int, codes binary, n binary"


def _cells(codes: np.ndarray, cells: int) -> np.ndarray:
    return (codes & np.uint64(cells - 1)).astype(np.int64)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Words, np.ndarray]]:
    """Language, code of the phrase without a word, words, and their codes in order."""
    for chunk in in_chunks(batches, CHUNK_BYTES):
        for lang in pc.unique(chunk["lang"]).to_pylist():
            found = read_words(chunk["text"].filter(pc.equal(chunk["lang"], lang)).combine_chunks(), SPACES, BREAKS)
            if len(found.ids):
                codes = word_codes(pa.concat_arrays([pa.array([b""]), found.distinct]), seed=zlib.crc32(lang.encode()))
                yield lang, codes[0], found, codes[1:][found.ids]


def _longer(codes: np.ndarray, single: np.ndarray, words: int, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the phrases of ``words`` words, and which lie within one piece."""
    return followed(codes[:-1], single[words - 1 :]), piece[: len(codes) - 1] == piece[words - 1 :]


def _pack(values: np.ndarray) -> bytes:
    """First the lowest byte of every number, then the next: the high ones are mostly 0 and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1) for x in column]
    return np.concatenate(planes, axis=1).T.copy().view(kind).ravel()


def _packed(counts: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Join ``counts`` of words, codes, starts and n, and pack each range of codes."""
    words = np.concatenate([np.full(len(codes), words) for words, codes, _, _ in counts])
    codes, start, n = (np.concatenate([c[i] for c in counts]) for i in (1, 2, 3))
    kinds = words << 8 | start
    for kind in np.unique(kinds):
        each, place = np.unique(codes[kinds == kind], return_inverse=True)
        total = np.bincount(place, n[kinds == kind]).astype(np.int64)
        part = ((each >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        borders = np.searchsorted(part, np.arange(parts + 1))
        some = np.flatnonzero(np.diff(borders))
        steps = [np.diff(each[borders[p] : borders[p + 1]], prepend=np.uint64(0)) for p in some]
        same = lambda value: pa.repeat(pa.scalar(int(value), pa.int32()), len(some))
        columns = [pa.array(some.astype(np.int32)), same(kind >> 8), same(kind & 255), pa.array([_pack(x) for x in steps], pa.binary()),
                   pa.array([_pack(total[borders[p] : borders[p + 1]]) for p in some], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "words", "start", "codes", "n"])


def _add_up(rows: pa.Table, least: int) -> pa.Table:
    """The phrases of one range with ``least`` occurrences, and those without a word."""
    length = np.array([len(x.as_buffer()) // 8 for x in rows["codes"]])
    # the hashes of each row were stored as steps from one to the next
    codes = np.concatenate([np.cumsum(x) for x in np.split(_unpack(rows["codes"], np.uint64), np.cumsum(length)[:-1])])
    codes, first, place = np.unique(codes, return_index=True, return_inverse=True)
    n = np.zeros(len(codes), np.int64)
    np.add.at(n, place, _unpack(rows["n"], np.int64))
    row = np.searchsorted(np.cumsum(length), first, "right")
    words, start = (rows[c].to_numpy()[row] for c in ("words", "start"))
    kept = (n >= least) | (words == 0)
    return pa.table({"words": words[kept], "code": codes[kept].view(np.int64), "start": start[kept], "n": n[kept]})


def _count(batches: Iterator[pa.RecordBatch], scan: int, shards: int, longest: int, reached: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Packed counts of all phrases under way in this scan, and the scan each began with."""
    held = []
    for _, nothing, found, single in _by_language(batches):
        if scan < shards:
            codes, n = np.unique(single, return_counts=True)
            held.append((1, codes, np.zeros(len(n), np.int64), n))
            # the phrase without a word stands before every word
            held.append((0, np.array([nothing]), np.zeros(1, np.int64), np.array([len(single)])))
        codes = single
        for words in range(2, min(longest, len(single)) + 1):
            when = reached[_cells(codes, len(reached))]
            start = np.maximum(when[:-1], when[1:]).astype(np.int64) + 1
            codes, whole = _longer(codes, single, words, found.piece)
            under_way = whole & (start <= NEVER) & (start <= scan) & (scan < start + shards)
            each, first, n = np.unique(codes[under_way], return_index=True, return_counts=True)
            held.append((words, each, start[under_way][first], n))
        if sum(len(codes) for _, codes, _, _ in held) >= HELD_COUNTS:
            yield from _packed(held, parts)
            held = []
    if held:
        yield from _packed(held, parts)


def _write_out(batches: Iterator[pa.RecordBatch], longest: int, wanted: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The text of all phrases whose bit is set in each bitmap of ``wanted``."""

    def marked(codes: np.ndarray) -> np.ndarray:
        found = np.ones(len(codes), bool)
        for nth, bits in enumerate(wanted):
            place = _cells(codes >> np.uint64(32 * nth), 8 * len(bits))
            found &= bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
        return found

    def rows(lang: str, words: int, codes: np.ndarray, phrases: pa.Array) -> pa.RecordBatch:
        columns = [pa.array(codes.view(np.int64)), pa.repeat(pa.scalar(lang), len(codes)), pa.repeat(pa.scalar(words, pa.int32()), len(codes)), phrases]
        return pa.RecordBatch.from_arrays(columns, ["code", "lang", "words", "phrase"])

    for lang, nothing, found, single in _by_language(batches):
        if marked(np.array([nothing]))[0]:
            yield rows(lang, 0, np.array([nothing]), pa.array([""]))
        distinct, codes, whole = found.distinct.cast(pa.string()), single, True
        for words in range(1, min(longest, len(single)) + 1):
            if words > 1:
                codes, whole = _longer(codes, single, words, found.piece)
            at = np.flatnonzero(whole & marked(codes))
            each, first = np.unique(codes[at], return_index=True)
            if len(each):
                parts = [distinct.take(pa.array(found.ids[at[first] + i])) for i in range(words)]
                yield rows(lang, words, each, pc.binary_join_element_wise(*parts, " "))


def _bitmap(phrases: DataFrame, code: Column, size: int) -> np.ndarray:
    """``size`` bits, of which those that the last bits of ``code`` number are set."""
    place = code.bitwiseAND(size - 1) + 1  # bitmaps number their places from 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    found = np.zeros(size // 8, np.uint8)
    for bucket, bits in phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(bits).collect():
        part = found[(bucket - 1) * len(bits) : bucket * len(bits)]
        part[:] = np.frombuffer(bits, np.uint8)[: len(part)]
    return found


def _mark(table: np.ndarray, phrases: DataFrame, value: int) -> bool:
    """Set the free cells of ``phrases`` in ``table`` to ``value``; tells whether there were any."""
    fresh = (np.unpackbits(_bitmap(phrases, F.col("code"), len(table)), bitorder="little") == 1) & (table == NEVER)
    table[fresh] = value
    return bool(fresh.any())


def count_phrases(
    docs: DataFrame, least: int = 10, longest: int = 3, shards: int = 2, cells: int = 1 << 24,
    id_column: str = "doc_id", text: str = "text", lang: str = "lang",
) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in a language.

    Returns lang, words, phrase and n; the phrase of no words has the number of all
    words. Words are runs without spaces and tabs, A to Z in lower case; phrases
    don't reach over line ends or the marks .,;:!? and may overlap. Missing texts
    are empty, a missing language is ``und``, repeated rows count each, and an
    empty table gives no rows. ``cells``, a power of two, bounds the memory of each
    worker, one byte a cell.
    """
    spark = docs.sparkSession
    dealt = docs.select(
        F.coalesce(docs[f"`{lang}`"], F.lit("und")).alias("lang"), docs[f"`{text}`"].alias("text"),
        F.pmod(F.xxhash64(docs[f"`{id_column}`"]), F.lit(shards)).cast("int").alias("shard"),
    )
    counts = "words int, code bigint, start int, n bigint"
    reached = np.full(cells, NEVER, np.uint8)
    with passing_folder(spark, "phrase-scans") as folder:
        dealt.write.partitionBy("shard").parquet(f"{folder}/shards")
        stored = spark.read.schema(dealt.schema).parquet(f"{folder}/shards")
        parts = 1 + (stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
        done = []
        with passing_folder(spark, "phrase-counts") as counted:
            scan, last = 0, shards - 1
            while scan <= last:
                known = spark.sparkContext.broadcast(reached)
                count = lambda batches, scan=scan, known=known: _count(batches, scan, shards, longest, known.value, parts)
                stored.where(F.col("shard") == scan % shards).select("lang", "text").mapInArrow(count, PACKED).write.parquet(f"{counted}/scan-{scan}")
                known.unpersist()
                # all counts so far of phrases that haven't seen every shard before this scan
                recent = spark.read.schema(PACKED).parquet(*[f"{counted}/scan-{s}" for s in range(max(0, scan - shards + 1), scan + 1)])
                open_ = recent.where(F.col("start") + shards > scan).groupBy("part")
                open_.applyInArrow(lambda rows: _add_up(rows, least), counts).write.parquet(f"{folder}/frequent-{scan}")
                frequent = spark.read.schema(counts).parquet(f"{folder}/frequent-{scan}")
                done.append(frequent.where(F.col("start") + shards - 1 == scan))
                if _mark(reached, frequent.where(F.col("words").between(1, longest - 1)), scan):
                    last = scan + shards
                scan += 1

        complete = reduce(DataFrame.union, done).select("code", "words", "n")
        missing, names = complete, []
        nth_slice = F.pmod(F.xxhash64("text"), F.lit(SLICES))
        for first, end in zip([0, *BORDERS], BORDERS):
            # two bitmaps, together as large as the table of cells
            wanted = [_bitmap(missing, F.shiftrightunsigned("code", 32 * nth), 4 * cells) for nth in range(2)]
            known = spark.sparkContext.broadcast(wanted)
            write_out = lambda batches, known=known: _write_out(batches, longest, known.value)
            searched = stored.where((nth_slice >= first) & (nth_slice < end)).select("lang", "text")
            found = searched.mapInArrow(write_out, "code bigint, lang string, words int, phrase string").distinct()
            names.append(written(found.join(missing, ["code", "words"]).select("code", "lang", "words", "phrase", "n"), "phrases"))
            known.unpersist()
            if end < SLICES:
                missing = missing.join(names[-1], ["code", "words"], "left_anti")
                missing.write.parquet(f"{folder}/missing-{end}")
                missing = spark.read.schema(complete.schema).parquet(f"{folder}/missing-{end}")
        return reduce(DataFrame.union, names).select("lang", "words", "phrase", "n")


def _part(phrase: Column, first: int, words: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def _phrases_inside(phrases: DataFrame, words: int) -> DataFrame:
    """The phrases of ``words`` words within each longer one, with its count."""
    starts = F.sequence(F.lit(1), F.col("words") - words + 1)
    inside = F.transform(starts, lambda i: _part(F.col("phrase"), i, F.lit(words)))
    return phrases.where(F.col("words") > words).select("lang", F.explode(inside).alias("phrase"), "a")


def collocations(
    docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered: int = 50,
    id_column: str = "doc_id", text: str = "text", lang: str = "lang", shards: int = 2,
) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    A phrase is cut in two where that explains it best: with ``a`` occurrences of
    the phrase, ``l`` of the first part and ``r`` of the rest, its score is
    1,000,000 a a / (l r), rounded down, for the cut with the lowest score. A phrase
    is left out if one longer phrase around it has at least ``covered`` percent of
    its occurrences. Equal scores are ordered by occurrences, then by phrase. For
    odd rows see ``count_phrases``.
    """
    counts = count_phrases(docs, least, longest, shards, id_column=id_column, text=text, lang=lang)
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    known = counts.where(F.col("words").between(1, longest - 1)).select("lang", "phrase", "n")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _part(F.col("phrase"), 1, F.col("k"))).join(known.toDF("lang", "left", "l"), ["lang", "left"]).drop("left")
    cuts = cuts.withColumn("right", _part(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k"))).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    # products pass 64 bits; 38 digits hold them for counts up to 10^15
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumns({"top": F.lit(1_000_000).cast("decimal(7,0)") * wide("a") * wide("a"), "bottom": wide("l") * wide("r")})
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut"))

    inner = [_phrases_inside(phrases, size) for size in range(2, longest)]
    scored = best
    if inner:
        around = reduce(DataFrame.union, inner).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        scored = best.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )

"""Removing lines that repeat an earlier line, also with one word changed.

Equal lines meet by their hash. For near equal lines, every line is written
down with each of its words left out in turn: two lines that differ in one word
then share such a variant at the same place, and a line with one word more
shares it with the shorter line itself. Only lines that have their first or
last half in common with another line can be that near, so only those get
variants. All steps are joins and aggregates on hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matspark.llm.storage import written

LINE = ["line_a", "line_b"]
WORDS = r"[ \t]+"


def _line_hashes(line: Column) -> list[Column]:
    """128 bits that stand for a line."""
    return [F.xxhash64(line).alias("line_a"), F.xxhash64(F.lit(1), line).alias("line_b")]


def _halves(words: Column, count: Column) -> Column:
    """Hashes of which lines within one word of each other share at least one.

    Of two such lines, the shorter with n words, either the first or the last
    (n - 1) div 2 words are equal. A line can be the shorter or the longer one.
    """
    parts = []
    for shorter in (0, 1):
        size = F.floor((count - 1 - shorter) / 2).cast("int")
        parts += [
            F.xxhash64(F.lit("first"), size, F.slice(words, F.lit(1), size)),
            F.xxhash64(F.lit("last"), size, F.slice(words, count - size + 1, size)),
        ]
    return F.array_distinct(F.array(*parts))


def _running_xor(values: Column, count: Column) -> Column:
    """Each of ``count`` values joined with all before it, by doubling the reach in each step."""
    return F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(count)).cast("int")), values,
        lambda sums, step: F.transform(
            sums, lambda x, i: x.bitwiseXOR(F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), step)), F.lit(0).cast("long")))
        ),
    )


def _without_each_word(words: Column, count: Column) -> Column:
    """(variant, place) for the line itself, place 0, and without each word.

    A variant joins the hashes of (word, place) by exclusive or. Words behind the
    one left out move up a place, so every variant follows from running sums over
    the line, and long lines cost little more a word than short ones.
    """
    moved_up = lambda w, i: F.xxhash64(w, i - 1)
    total = F.aggregate(F.transform(words, moved_up), F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
    changes = F.transform(words, lambda w, i: F.xxhash64(w, i).bitwiseXOR(moved_up(w, i)))
    # item i has the first i words at their places and the others moved up
    sums = _running_xor(F.concat(F.array(total), changes), count + 1)
    variant = lambda value, place: F.struct(value.alias("variant"), place.alias("place"))
    return F.flatten(F.transform(F.array(sums), lambda s: F.concat(
        F.array(variant(F.element_at(s, -1), F.lit(0))),
        F.transform(words, lambda w, i: variant(F.get(s, i).bitwiseXOR(moved_up(w, i)), i + 1)),
    )))


def _near_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The lines that have an earlier line within one word."""
    halves = distinct.where("halves is not null").select(*LINE, F.explode("halves").alias("half"))
    common = halves.groupBy("half").count().where("count > 1").select("half")
    suspects = distinct.join(halves.join(common, "half", "left_semi").select(*LINE).distinct(), LINE)

    # the words of a suspect are read where it occurs first
    wanted = suspects.select("first.*", *LINE).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("pos", *LINE)).alias("wanted"))
    found = _with_lines(_joined(docs, wanted, "inner"))
    texts = found.select(F.explode(F.transform("wanted", lambda w: F.struct(w["pos"], w["line_a"], w["line_b"], F.get("lines", w["pos"]).alias("line")))).alias("s"), "doc_id", "text_key")
    order = F.struct("doc_id", "text_key", F.col("s.pos"))
    suspects = texts.select(order.alias("first"), "s.line_a", "s.line_b", F.explode(F.array(F.split("s.line", WORDS))).alias("words"))

    variants = written(suspects.select("first", *LINE, F.inline(_without_each_word(F.col("words"), F.size("words")))), "line-variants")
    # most variants belong to one line only
    common = variants.groupBy("variant").count().where("count > 1").select("variant")
    variants = written(variants.join(common, "variant", "left_semi"), "common-variants")
    # lines that share a variant at one place differ in that word only
    slots = variants.groupBy("variant", "place").agg(F.min("first").alias("earliest"), F.count("*").alias("n"))
    swapped = variants.where("place > 0").join(slots.where("place > 0 and n > 1"), ["variant", "place"])
    # a line and the same line with one word more
    whole = slots.where("place = 0").select("variant", "earliest")
    longer = variants.where("place > 0").join(whole, "variant")
    longest = slots.where("place > 0").groupBy("variant").agg(F.min("earliest").alias("earliest"))
    shorter = variants.where("place = 0").join(longest, "variant")
    pairs = [x.where(F.col("earliest") < F.col("first")).select(*LINE) for x in (swapped, longer, shorter)]
    return pairs[0].union(pairs[1]).union(pairs[2]).distinct()


def _joined(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    marks = marks.withColumnsRenamed({"doc_id": "of_id", "text_key": "of_text"})
    same = docs["doc_id"].eqNullSafe(marks["of_id"]) & (docs["text_key"] == marks["of_text"])
    return docs.join(marks, same, how).drop("of_id", "of_text")


def _with_lines(docs: DataFrame) -> DataFrame:
    # the generator makes the lines once a row, where an expression could be repeated
    kept = [c for c in docs.columns if c != "text"]
    return docs.select(*kept, F.explode(F.array(F.split("text", "\n"))).alias("lines"))


def _without(lines: Column, removed: Column) -> Column:
    """``lines`` without those at the sorted places ``removed``, in one pass."""
    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda p: p + 1))
    ends = F.concat(removed, F.array(F.size(lines)))
    return F.flatten(F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), lambda b: F.slice(lines, b["s"] + 1, b["e"] - b["s"])))


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", near_words: tuple[int, int | None] = (10, None), counts: bool = False
) -> DataFrame:
    """Take out of every text the lines that repeat an earlier line.

    Earlier means in a document with a smaller id, or further up in the same
    one. Lines of ``near_words`` words, at least and at most, repeat an earlier
    line also if one word is changed, added or left out; others must be equal.
    Lines without a word stay. A document that loses all its lines keeps an empty
    text, a missing text stays missing, and all rows and columns are kept.
    Documents without an id come first; rows with equal id and text count as one
    document and are treated alike. With ``counts`` the columns n_lines and
    n_removed follow.
    """
    rest = [c for c in docs.columns if c not in (id_column, text)]
    rows = docs.select(
        docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text}`"].alias("text"), F.xxhash64(docs[f"`{text}`"]).alias("text_key"),
        *([F.struct(*[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(rest)]).alias("rest")] if rest else []),
    )
    texts = rows.select("doc_id", "text", "text_key")
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.rlike("line", F.lit(r"[^ \t\r\x0b\f]")))
    lines = lines.select("doc_id", "text_key", "pos", "line", *_line_hashes(F.col("line")))

    words = F.col("words")
    count = F.size(words)
    least, most = near_words
    fits = count >= least if most is None else count.between(least, most)
    cut = lines.select("doc_id", "text_key", "pos", *LINE, F.explode(F.array(F.split("line", WORDS))).alias("words"))
    keyed = cut.select(F.struct("doc_id", "text_key", "pos").alias("first"), *LINE, F.when(fits, _halves(words, count)).alias("halves"))
    distinct = written(keyed.groupBy(*LINE).agg(F.min("first").alias("first"), F.count("*").alias("copies"), F.first("halves").alias("halves")), "lines")

    near = _near_repeats(texts, distinct).withColumn("near", F.lit(True))
    marked = written(distinct.select(*LINE, "first", "copies").join(near, LINE, "left").where("near or copies > 1"), "repeated-lines")
    repeats = lines.select("doc_id", "text_key", "pos", *LINE).join(marked, LINE).where(F.col("near").isNotNull() | (F.struct("doc_id", "text_key", "pos") != F.col("first")))
    removed = repeats.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("pos")).alias("removed"))

    left = _with_lines(_joined(rows, removed, "left"))
    kept = F.when(F.col("removed").isNull(), F.col("lines")).otherwise(_without(F.col("lines"), F.col("removed")))
    values = {id_column: F.col("doc_id"), text: F.array_join(kept, "\n")}
    values |= {c: F.col(f"rest.c{i}") for i, c in enumerate(rest)}
    figures = [F.when(F.col(c).isNull(), 0).otherwise(F.size(c)).alias(n) for c, n in (("lines", "n_lines"), ("removed", "n_removed"))]
    return left.select(*[values[c].alias(c) for c in docs.columns], *(figures if counts else []))

"""Exact and approximate order statistics per group, without single-task sorts.

An exact median over a column needs the values at two middle ranks. Sorting
a whole column in one task does not scale, and ``percentile`` keeps every
distinct value of a group in one aggregation buffer. Instead, an
approximate quantile sketch brackets the wanted ranks (its rank error is
bounded by ``n / accuracy``), one pass counts the values below and inside
the bracket, and only the distinct bracketed values are sorted, per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matspark.functions.columns import col_ref, nan_to_null

DEFAULT_ACCURACY = 10000


def exact_quantile_ranks(
    values: DataFrame,
    group: str,
    value: str,
    q: float,
    accuracy: int = DEFAULT_ACCURACY,
    tiebreak: str | None = None,
) -> DataFrame:
    """Values at the two ranks around quantile ``q`` of each group.

    Meant for a bounded number of groups (columns of a table, or one): the
    per-group bracket table is broadcast to the value rows.

    Returns ``(group, n, lower, upper)`` where lower and upper are the
    values at 0-based ranks floor(q(n-1)) and ceil(q(n-1)) of the group's
    sorted non-NULL values. With ``tiebreak``, rows are ordered by
    (value, tiebreak) and the tiebreak values at those ranks are returned
    as ``lower_tb`` and ``upper_tb``.
    """
    v = values.select(F.col(group).alias("_g"), F.col(value).alias("_v"), *(
        [F.col(tiebreak).alias("_t")] if tiebreak else []
    )).where(F.col("_v").isNotNull())
    margin = 2.0 / accuracy
    p_lo = max(0.0, q - margin)
    p_hi = min(1.0, q + margin)
    stats = v.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(F.lit(p_lo), F.lit(p_hi)), accuracy).alias("_b"),
    )
    stats = stats.select(
        "_g",
        "n",
        F.floor(F.lit(q) * (F.col("n") - 1)).cast("long").alias("_r_lo"),
        F.ceil(F.lit(q) * (F.col("n") - 1)).cast("long").alias("_r_hi"),
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
    )
    # Counts below and inside the bracket; one row per group, so the join
    # side stays as small as the number of groups.
    counted = (
        v.join(F.broadcast(stats), "_g")
        .groupBy("_g", "n", "_r_lo", "_r_hi", "_lo", "_hi")
        .agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
            F.count_if((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_inside"),
        )
    )
    # A bracket that misses a wanted rank falls back to the group's full range.
    ok = (F.col("_r_lo") >= F.col("_below")) & (F.col("_r_hi") < F.col("_below") + F.col("_inside"))
    bounds = counted.select(
        "_g",
        "n",
        "_r_lo",
        "_r_hi",
        F.when(ok, F.col("_lo")).alias("_lo"),
        F.when(ok, F.col("_hi")).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    inside = v.join(F.broadcast(bounds), "_g").where(
        F.col("_lo").isNull() | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    )
    # Equal values become one row with a count before they are ordered, so a
    # value that most rows share does not bring those rows into one task.
    order = ["_v"] + (["_t"] if tiebreak else [])
    distinct = inside.groupBy("_g", "n", "_r_lo", "_r_hi", "_below", *order).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("_g").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = distinct.withColumn("_end", F.col("_below") + F.sum("_rows").over(w))

    def holds(rank: str) -> Column:
        return (F.col(rank) < F.col("_end")) & (F.col(rank) >= F.col("_end") - F.col("_rows"))

    picked = ranked.where(holds("_r_lo") | holds("_r_hi"))
    aggs = [
        F.max("n").alias("n"),
        F.max(F.when(holds("_r_lo"), F.col("_v"))).alias("lower"),
        F.max(F.when(holds("_r_hi"), F.col("_v"))).alias("upper"),
    ]
    if tiebreak:
        aggs += [
            F.max(F.when(holds("_r_lo"), F.col("_t"))).alias("lower_tb"),
            F.max(F.when(holds("_r_hi"), F.col("_t"))).alias("upper_tb"),
        ]
    return picked.groupBy("_g").agg(*aggs).withColumnRenamed("_g", group)


def exact_medians(values: DataFrame, group: str, value: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle
    values for an even count. Returns ``(group, present, median)`` for groups
    with at least one non-NULL value."""
    r = exact_quantile_ranks(values, group, value, 0.5, accuracy)
    return r.select(
        group,
        F.col("n").alias("present"),
        ((F.col("lower") + F.col("upper")) / 2.0).alias("median"),
    )


def exact_column_medians(table: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact median of each numeric column, found as by ``exact_medians``.

    The columns are read side by side instead of as one row per cell. Each batch of
    rows is reduced to the number of values below the bracket of a column and the
    distinct ones inside. Returns ``(column_name, present, median)`` for columns with at
    least one value; NaN counts as missing.
    """
    spark, margin = table.sparkSession, 2.0 / accuracy
    result = "column_name string, present bigint, median double"
    if not columns:
        return spark.createDataFrame([], result)
    values = table.select(*[nan_to_null(col_ref(c).cast("double")).alias(f"c{i}") for i, c in enumerate(columns)])
    around = F.array(F.lit(0.5 - margin), F.lit(0.5 + margin))
    found = values.agg(
        F.array(*[F.count(c) for c in values.columns]), F.array(*[F.percentile_approx(c, around, accuracy) for c in values.columns])
    ).first()
    present = dict(enumerate(found[0]))
    brackets = {i: b for i, b in enumerate(found[1]) if present[i]}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, value, n = [], [], []
            for i, (low, high) in brackets.items():
                x = batch.column(i).drop_null().to_numpy()
                inside, times = np.unique(x[(x >= low) & (x <= high)], return_counts=True)
                at.append(np.full(len(inside) + 1, i))
                value += [[np.nan], inside]
                n += [[np.count_nonzero(x < low)], times]
            if at:
                values_or_none = pa.array(np.concatenate(value), from_pandas=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(at)), values_or_none, pa.array(np.concatenate(n).astype(np.int64))], ["at", "value", "n"])

    # the row without a value counts what lies below the bracket, and comes first
    counted = values.mapInArrow(count, "at bigint, value double, n bigint").groupBy("at", "value").agg(F.sum("n").alias("n"))
    end = F.sum("n").over(Window.partitionBy("at").orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0))
    middle = spark.createDataFrame([(i, (n - 1) // 2, n // 2) for i, n in present.items()], "at bigint, lower bigint, upper bigint")
    ranked = counted.withColumn("end", end).join(F.broadcast(middle), "at").where("value is not null")
    holds = lambda rank: (F.col(rank) < F.col("end")) & (F.col(rank) >= F.col("end") - F.col("n"))
    picked = ranked.groupBy("at").agg(*[F.max(F.when(holds(rank), F.col("value"))).alias(rank) for rank in ("lower", "upper")])
    medians = {r["at"]: (r["lower"] + r["upper"]) / 2.0 for r in picked.where("lower is not null and upper is not null").collect()}
    rows = spark.createDataFrame([(columns[i], present[i], m) for i, m in medians.items()], result)
    # brackets that miss a middle rank
    missed = [i for i in brackets if i not in medians]
    if missed:
        cells = F.array(*[F.struct(F.lit(columns[i]).alias("column_name"), F.col(f"c{i}").alias("x")) for i in missed])
        rows = rows.union(exact_medians(values.select(F.inline(cells)), "column_name", "x", accuracy))
    return rows


def approx_medians(values: DataFrame, group: str, value: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median per group from a quantile sketch; rank error at most
    ``present / accuracy``. Returns ``(group, present, median)``."""
    return values.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("present"),
        F.percentile_approx(value, 0.5, accuracy).cast("double").alias("median"),
    )

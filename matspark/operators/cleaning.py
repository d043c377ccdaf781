"""Cleaning the wide table: sparse columns, median imputation, one-hot text.

The learned state (dropped columns, medians, category levels) is small, one
row per column or level, and is stored beside the clean table so that new
rows can be cleaned the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matspark.functions.columns import col_ref, nan_to_null
from matspark.operators.features import FeatureColumn, NameRegistry
from matspark.operators.joins import bounded_collect
from matspark.operators.quantiles import exact_column_medians

NUMERIC_SOURCES = ("system", "number", "element")
NAN_SUFFIX = "nan"


def drop_decisions(fractions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Mark columns whose missing fraction is strictly above ``threshold``."""
    return fractions.select(
        "source", "feature", "column_name", "fraction", (F.col("fraction") > threshold).alias("dropped")
    )


def kept_columns(schema: list[FeatureColumn], decisions: DataFrame) -> list[FeatureColumn]:
    dropped = {r["column_name"] for r in bounded_collect(decisions.where("dropped"), 100000, "dropped columns")}
    return [c for c in schema if c.source != "id" and c.column_name not in dropped]


def column_medians(wide: DataFrame, numeric: list[FeatureColumn]) -> DataFrame:
    """Exact median and present count of each numeric column (NaN excluded)."""
    med = exact_column_medians(wide, [c.column_name for c in numeric])
    spark = wide.sparkSession
    names = spark.createDataFrame(
        [(c.source, c.source_name, c.column_name) for c in numeric],
        "source string, feature string, column_name string",
    )
    return names.join(med, "column_name", "left").select(
        "source",
        "feature",
        "column_name",
        F.coalesce("present", F.lit(0)).cast("long").alias("present"),
        "median",
    )


def category_levels(wide: DataFrame, text: list[FeatureColumn], max_levels: int = 100) -> DataFrame:
    """Levels and material counts of each text column, with the encodable guard.

    NULL cells form one row with level NULL; ``feature_levels`` counts the
    non-NULL levels, and a column is encodable with at most ``max_levels``.
    """
    if not text:
        return wide.sparkSession.createDataFrame(
            [], "feature string, column_name string, level string, materials bigint, feature_levels bigint, encodable boolean"
        )
    structs = F.array(
        *[
            F.struct(F.lit(c.source_name).alias("feature"), F.lit(c.column_name).alias("column_name"), col_ref(c.column_name).alias("level"))
            for c in text
        ]
    )
    long = wide.select(F.inline(structs))
    counts = long.groupBy("feature", "column_name", "level").agg(F.count(F.lit(1)).alias("materials"))
    # One row per text column; a column of identifiers has as many levels as
    # there are materials, too many to count within one task's window.
    totals = counts.groupBy("column_name").agg(F.count("level").alias("feature_levels"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "feature",
        "column_name",
        "level",
        "materials",
        "feature_levels",
        (F.col("feature_levels") <= max_levels).alias("encodable"),
    )


@dataclass
class Indicator:
    feature: str  # text key
    column_name: str  # text column of the wide table
    level: str | None  # None for the missing indicator
    name: str


@dataclass
class CleanState:
    """What cleaning learned from the whole table."""

    numeric: list[FeatureColumn]
    medians: dict[str, float | None]
    indicators: list[Indicator]
    refused: list[str] = field(default_factory=list)


def plan_indicators(
    text: list[FeatureColumn], levels: DataFrame, taken: list[str], max_levels: int = 100
) -> tuple[list[Indicator], list[str]]:
    """Indicator names per encodable text column, levels in code-point order,
    the missing indicator last; names unique ignoring case."""
    rows = bounded_collect(
        levels.where(F.col("encodable") & F.col("level").isNotNull()).select("column_name", "level"),
        max(len(text), 1) * max_levels,
        "category levels",
    )
    by_col: dict[str, list[str]] = {}
    for r in rows:
        by_col.setdefault(r["column_name"], []).append(r["level"])
    refused_rows = levels.where(~F.col("encodable")).select("column_name").distinct().collect()
    refused = sorted(r["column_name"] for r in refused_rows)
    reg = NameRegistry(taken)
    out: list[Indicator] = []
    for c in text:
        if c.column_name in refused:
            continue
        for lv in sorted(by_col.get(c.column_name, [])):
            out.append(Indicator(c.source_name, c.column_name, lv, reg.claim(f"{c.column_name}_{lv}")))
        out.append(Indicator(c.source_name, c.column_name, None, reg.claim(f"{c.column_name}_{NAN_SUFFIX}")))
    return out, refused


def apply_clean(wide: DataFrame, state: CleanState) -> DataFrame:
    """The clean table: imputed numeric columns, then boolean indicators."""
    cols = [F.col("id")]
    for c in state.numeric:
        med = state.medians.get(c.column_name)
        cols.append(F.coalesce(nan_to_null(col_ref(c.column_name).cast("double")), F.lit(med).cast("double")).alias(c.column_name))
    for ind in state.indicators:
        ref = col_ref(ind.column_name)
        if ind.level is None:
            expr = ref.isNull()
        else:
            expr = F.coalesce(ref == F.lit(ind.level), F.lit(False))
        cols.append(expr.alias(ind.name))
    return wide.select(*cols)


def standard_levels(levels: DataFrame, max_meanings: int = 100) -> DataFrame:
    """The standard spelling of each (feature, level) with its ``materials``.

    Levels mean the same if they are equal after trimming and ignoring case.
    The trimmed spelling of the most materials is the standard, ties go to the
    smallest by code point.
    """
    trimmed = F.btrim("level", F.lit(" \t\r\n"))
    named = levels.select("*", trimmed.alias("spelling"), F.lower(trimmed).alias("meaning"))
    spellings = named.groupBy("feature", "meaning", "spelling").agg(F.sum("materials").alias("n"))
    meanings = spellings.groupBy("feature", "meaning").agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"), F.sum("n").alias("standard_materials")
    )
    encodable = meanings.groupBy("feature").count().where(F.col("count") <= max_meanings).select("feature")
    return (
        named.join(meanings.join(encodable, "feature", "left_semi"), ["feature", "meaning"])
        .select("feature", "level", "materials", "standard", "standard_materials")
    )

"""Cleaning jobs: learn drop, median and level state, write the clean table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matspark.functions.columns import col_ref, nan_to_null
from matspark.operators import cleaning, features
from matspark.operators.quantiles import approx_medians
from matspark.plans.features import full_features
from matspark.plans.store import exists, stage_dir, write_parquet

DROP_THRESHOLD = 0.5
MAX_LEVELS = 100


@dataclass
class CleanTable:
    table: DataFrame
    state: cleaning.CleanState
    path: str


def _learn(spark: SparkSession, data_dir: str, threshold: float, max_levels: int):
    ft = full_features(spark, data_dir)
    return ft, *_kept(ft.wide, ft.schema, threshold)


def _kept(wide: DataFrame, schema: list[features.FeatureColumn], threshold: float):
    """The drop decisions, and the numeric and text columns that stay."""
    decisions = cleaning.drop_decisions(features.missing_fractions(wide, schema), threshold)
    kept = cleaning.kept_columns(schema, decisions)
    return decisions, [c for c in kept if c.source in cleaning.NUMERIC_SOURCES], [c for c in kept if c.source == "text"]


def learn_state(
    spark: SparkSession, wide: DataFrame, schema: list[features.FeatureColumn], base: str, threshold: float, max_levels: int
) -> cleaning.CleanState:
    """Learn how to clean from the rows of ``wide``, and store it below ``base``."""
    decisions, numeric, text = _kept(wide, schema, threshold)
    write_parquet(decisions.coalesce(1), base + "/dropped")
    write_parquet(cleaning.column_medians(wide, numeric).coalesce(1), base + "/medians")
    write_parquet(cleaning.category_levels(wide, text, max_levels), base + "/levels")
    med = {r["column_name"]: r["median"] for r in spark.read.parquet(base + "/medians").collect()}
    taken = ["id"] + [c.column_name for c in numeric]
    indicators, refused = cleaning.plan_indicators(text, spark.read.parquet(base + "/levels"), taken, max_levels)
    state = cleaning.CleanState(numeric, med, indicators, refused)
    _write_state(spark, base, state)
    return state


def clean_dir(spark: SparkSession, data_dir: str, threshold: float = DROP_THRESHOLD, max_levels: int = MAX_LEVELS) -> str:
    """Folder of the clean table and what was learned for it."""
    return stage_dir(spark, data_dir, f"features_clean_t{threshold}_l{max_levels}")


def clean_table(
    spark: SparkSession, data_dir: str, threshold: float = DROP_THRESHOLD, max_levels: int = MAX_LEVELS, reuse: bool = True
) -> CleanTable:
    """Drop sparse columns, impute medians, one-hot encode text; written once.

    Stored beside the table: dropped columns, medians, levels, the
    indicator plan and text columns refused for too many levels.
    """
    base = clean_dir(spark, data_dir, threshold, max_levels)
    if reuse and exists(spark, base + "/table/_SUCCESS") and exists(spark, base + "/state/_SUCCESS"):
        return CleanTable(spark.read.parquet(base + "/table"), _read_state(spark, base), base + "/table")
    ft = full_features(spark, data_dir)
    state = learn_state(spark, ft.wide, ft.schema, base, threshold, max_levels)
    write_parquet(cleaning.apply_clean(ft.wide, state), base + "/table")
    return CleanTable(spark.read.parquet(base + "/table"), state, base + "/table")


def _write_state(spark: SparkSession, base: str, state: cleaning.CleanState) -> None:
    rows = []
    for i, c in enumerate(state.numeric):
        rows.append(("numeric", i, c.column_name, c.source, c.source_name, c.data_type, None, state.medians.get(c.column_name)))
    for i, ind in enumerate(state.indicators):
        rows.append(("indicator", i, ind.name, "text", ind.feature, ind.column_name, ind.level, None))
    for i, r in enumerate(state.refused):
        rows.append(("refused", i, r, "text", r, "string", None, None))
    schema = (
        "kind string, position int, column_name string, source string, source_name string, "
        "detail string, level string, median double"
    )
    write_parquet(spark.createDataFrame(rows, schema).coalesce(1), base + "/state")


def _read_state(spark: SparkSession, base: str) -> cleaning.CleanState:
    rows = spark.read.parquet(base + "/state").collect()
    numeric, indicators, refused, med = [], [], [], {}
    for r in sorted(rows, key=lambda r: (r["kind"], r["position"])):
        if r["kind"] == "numeric":
            numeric.append(features.FeatureColumn(r["position"], r["column_name"], r["source"], r["source_name"], r["detail"]))
            med[r["column_name"]] = r["median"]
        elif r["kind"] == "indicator":
            indicators.append(cleaning.Indicator(r["source_name"], r["detail"], r["level"], r["column_name"]))
        else:
            refused.append(r["column_name"])
    return cleaning.CleanState(numeric, med, indicators, refused)


# ---------------------------------------------------------------- queries


def drop_sparse_columns(spark: SparkSession, data_dir: str, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """Which feature columns are dropped for being missing in over half the materials."""
    ft = full_features(spark, data_dir)
    d = cleaning.drop_decisions(features.missing_fractions(ft.wide, ft.schema), threshold)
    return d.select("source", "feature", "fraction", "dropped")


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every kept numeric feature."""
    ft, _, numeric, _ = _learn(spark, data_dir, DROP_THRESHOLD, MAX_LEVELS)
    return cleaning.column_medians(ft.wide, numeric).select("source", "feature", "present", "median")


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of every kept numeric feature, for very large tables."""
    ft, _, numeric, _ = _learn(spark, data_dir, DROP_THRESHOLD, MAX_LEVELS)
    long = features.numeric_long(ft.wide, [c.column_name for c in numeric])
    med = approx_medians(long, "column_name", "x")
    names = spark.createDataFrame(
        [(c.source, c.source_name, c.column_name) for c in numeric], "source string, feature string, column_name string"
    )
    return names.join(med, "column_name", "left").select(
        "source", "feature", F.coalesce("present", F.lit(0)).cast("long").alias("present"), "median"
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept numeric cells with missing values replaced by the column median."""
    ct = clean_table(spark, data_dir)
    ft = full_features(spark, data_dir)
    structs = []
    for c in ct.state.numeric:
        raw = nan_to_null(col_ref(c.column_name).cast("double"))
        med = F.lit(ct.state.medians.get(c.column_name)).cast("double")
        structs.append(
            F.struct(
                F.lit(c.source).alias("source"),
                F.lit(c.source_name).alias("feature"),
                F.coalesce(raw, med).alias("value"),
                raw.isNull().alias("imputed"),
            )
        )
    return ft.wide.select("id", F.inline(F.array(*structs)))


def category_levels(spark: SparkSession, data_dir: str, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Levels and counts of every kept text feature, with the encodable guard."""
    ft, _, _, text = _learn(spark, data_dir, DROP_THRESHOLD, max_levels)
    lv = cleaning.category_levels(ft.wide, text, max_levels)
    return lv.select("feature", "level", "materials", "feature_levels", "encodable")


def one_hot_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boolean indicator per level plus a missing indicator per text feature."""
    ct = clean_table(spark, data_dir)
    base = ct.path.rsplit("/", 1)[0]
    refused = [(r,) for r in ct.state.refused]
    write_parquet(spark.createDataFrame(refused, "column_name string").coalesce(1), base + "/refused_text")
    if not ct.state.indicators:
        return spark.createDataFrame([], "id bigint, feature string, indicator string, value boolean")
    structs = [
        F.struct(F.lit(i.feature).alias("feature"), F.lit(i.name).alias("indicator"), col_ref(i.name).alias("value"))
        for i in ct.state.indicators
    ]
    return ct.table.select("id", F.inline(F.array(*structs)))


def _cells(table: DataFrame, state: cleaning.CleanState) -> DataFrame:
    none = F.lit(None)
    cells = [(c.column_name, col_ref(c.column_name), none.cast("boolean")) for c in state.numeric]
    cells += [(i.name, none.cast("double"), col_ref(i.name)) for i in state.indicators]
    structs = [F.struct(F.lit(n).alias("column"), x.alias("num_value"), b.alias("bool_value")) for n, x, b in cells]
    return table.select("id", F.inline(F.array(*structs)))


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table in cell form: imputed numbers and indicators."""
    ct = clean_table(spark, data_dir)
    return _cells(ct.table, ct.state)


def clean_new_records(spark: SparkSession, data_dir: str, since: float = 25.0) -> DataFrame:
    """Materials created from ``since`` on (years since 2000), cleaned with what the earlier ones taught.

    Columns, medians and text levels come from the earlier materials alone, so
    models and tables made for those accept the new ones. A text not seen before
    sets no indicator.
    """
    ft = full_features(spark, data_dir)
    known = F.coalesce(F.col("ctime") < since, F.lit(False))
    base = stage_dir(spark, data_dir, f"features_new_{since}")
    learn_state(spark, ft.wide.where(known), ft.schema, base, DROP_THRESHOLD, MAX_LEVELS)
    state = _read_state(spark, base)
    write_parquet(cleaning.apply_clean(ft.wide.where(~known), state), base + "/table")
    return _cells(spark.read.parquet(base + "/table"), state)


def harmonize_text_levels(spark: SparkSession, data_dir: str, max_levels: int = MAX_LEVELS) -> DataFrame:
    """The standard spelling of each text level, and the text features rewritten with it.

    Levels that differ only in case or outer white space mean the same; the most
    common spelling stands for all. Features with more than ``max_levels``
    meanings are identifiers or free text and stay out.
    """
    ft, _, _, text = _learn(spark, data_dir, DROP_THRESHOLD, max_levels)
    base = stage_dir(spark, data_dir, f"text_standard_l{max_levels}")
    levels = cleaning.category_levels(ft.wide, text, max_levels).where("level is not null")
    write_parquet(cleaning.standard_levels(levels.select("feature", "level", "materials"), max_levels), base + "/levels")
    standards = spark.read.parquet(base + "/levels")
    cells = features.wide_to_cells(ft.wide, text, sources=("text",)).select("id", "feature", F.col("text_value").alias("level"))
    covered = cells.join(standards.select("feature").distinct(), "feature", "left_semi")
    replaced = covered.join(standards.select("feature", "level", "standard"), ["feature", "level"], "left")
    write_parquet(replaced.select("id", "feature", F.col("standard").alias("value")), base + "/table")
    return standards

"""Feature-table jobs: assemble, audit and describe the wide table.

``full_features`` builds the wide table once per input folder and stores it
with its schema; the query functions in this module read it back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matspark.functions.columns import col_ref
from matspark.operators import composition, features, properties
from matspark.operators.joins import spread_by_id
from matspark.plans.store import exists, joined_in_place, stage_dir, stored, write_parquet
from matspark.sources.tables import Tables


@dataclass
class FeatureTable:
    wide: DataFrame
    schema: list[features.FeatureColumn]
    path: str


def full_features(spark: SparkSession, data_dir: str, reuse: bool = True) -> FeatureTable:
    """The wide feature table of an input folder, built and written once.

    Side outputs next to it: the feature schema, the quarantine of
    conflicting (id, key) pairs and the missingness audit.
    """
    base = stage_dir(spark, data_dir, "features_full")
    table_path = base + "/table"
    schema_path = base + "/schema"
    if reuse and exists(spark, table_path + "/_SUCCESS") and exists(spark, schema_path + "/_SUCCESS"):
        schema = features.schema_from_rows(spark.read.parquet(schema_path).collect())
        return FeatureTable(spark.read.parquet(table_path), schema, table_path)
    t = Tables(spark, data_dir)
    parts = features.resolve_parts(t.systems, t.number_key_values, t.text_key_values, t.species, t.elements)
    # Quarantine: conflicting pairs with all their distinct values.
    q_num = properties.conflict_values(
        properties.known_ids(t.number_key_values, t.systems), parts.numbers, numeric=True
    ).select(F.lit("number").alias("source"), "id", "key", F.col("value").cast("string").alias("value"))
    q_txt = properties.conflict_values(
        properties.known_ids(t.text_key_values, t.systems), parts.texts, numeric=False
    ).select(F.lit("text").alias("source"), "id", "key", "value")
    write_parquet(q_num.unionByName(q_txt), base + "/quarantine")
    wide = features.assemble_wide(parts)
    write_parquet(wide, table_path)
    write_parquet(features.schema_frame(spark, parts.schema).coalesce(1), schema_path)
    stored_wide = spark.read.parquet(table_path)
    audit = features.missing_fractions(stored_wide, parts.schema)
    write_parquet(top_missing(audit, 10).coalesce(1), base + "/missing_top10")
    return FeatureTable(stored_wide, parts.schema, table_path)


def top_missing(fractions: DataFrame, k: int = 10) -> DataFrame:
    """The k features with the largest missing fraction, as percentages."""
    w = Window.orderBy(F.desc("fraction"), F.asc("feature"), F.asc("source"))
    top = fractions.orderBy(F.desc("fraction"), F.asc("feature"), F.asc("source")).limit(k)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "source",
        "feature",
        (F.col("fraction") * 100.0).alias("percent"),
    )


# ---------------------------------------------------------------- queries


def build_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide feature table in cell form: one row per material and feature."""
    ft = full_features(spark, data_dir)
    return features.wide_to_cells(ft.wide, ft.schema)


def feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the wide table plus descriptor columns, in order."""
    ft = full_features(spark, data_dir)
    number_keys = [c.source_name for c in ft.schema if c.source == "number"]
    text_keys = [c.source_name for c in ft.schema if c.source == "text"]
    symbols = [c.source_name for c in ft.schema if c.source == "element"]
    full = features.feature_schema(number_keys, text_keys, symbols, with_descriptors=True)
    return features.schema_frame(spark, full)


def pivot_numeric_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per material and numeric key (NULL when missing or conflicting)."""
    ft = full_features(spark, data_dir)
    cells = features.wide_to_cells(ft.wide, ft.schema, sources=("number",))
    return cells.select("id", F.col("feature").alias("key"), F.col("num_value").alias("value"))


def pivot_text_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per material and text key (NULL when missing or conflicting)."""
    ft = full_features(spark, data_dir)
    cells = features.wide_to_cells(ft.wide, ft.schema, sources=("text",))
    return cells.select("id", F.col("feature").alias("key"), F.col("text_value").alias("value"))


def pivot_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element count per material and symbol: averaged repeats, 0 for absent
    elements, NULL for materials without any mapped composition."""
    ft = full_features(spark, data_dir)
    cells = features.wide_to_cells(ft.wide, ft.schema, sources=("element",))
    return cells.select("id", F.col("feature").alias("symbol"), F.col("num_value").alias("count"))


def map_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composition rows with element symbol, mass and radius."""
    t = Tables(spark, data_dir)
    return composition.map_elements(t.species, t.elements)


def composition_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element fraction per material and symbol, the composition labels."""
    ft = full_features(spark, data_dir)
    symbols = {c.column_name: c.source_name for c in ft.schema if c.source == "element"}
    wide = composition.composition_fractions(ft.wide, {c: f"_{i}" for i, c in enumerate(symbols)})
    cells = [F.struct(F.lit(s).alias("symbol"), F.col(f"_{i}").alias("fraction")) for i, s in enumerate(symbols.values())]
    return wide.select("id", F.inline(F.array(*cells))) if cells else spark.createDataFrame([], "id bigint, symbol string, fraction double")


def missing_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of materials missing each feature of the wide table."""
    ft = full_features(spark, data_dir)
    return features.missing_fractions(ft.wide, ft.schema).drop("column_name")


def top_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features with the largest missing fraction, in percent."""
    return top_missing(missing_fractions(spark, data_dir), 10)


def materials_with_property(spark: SparkSession, data_dir: str, key: str = "gap_gw") -> DataFrame:
    """Materials having at least one row of ``key`` (any value), with the row count."""
    t = Tables(spark, data_dir)
    rows = properties.known_ids(t.number_key_values.where(F.col("key") == key), t.systems)
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))


def band_gap_comparison(spark: SparkSession, data_dir: str, key: str = "gap_gw") -> DataFrame:
    """Baseline gap paired with the hybrid and GW gaps of materials with a GW gap."""
    selected = materials_with_property(spark, data_dir, key).select("id")
    if selected.limit(1).count() == 0:
        raise ValueError(f"no material has the property {key!r}; nothing to compare")
    values = pivot_numeric_properties(spark, data_dir).where(F.col("key").isin("gap", "gap_hse", "gap_gw"))
    wide = (
        values.join(selected, "id", "left_semi")
        .groupBy("id")
        .agg(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in ("gap", "gap_hse", "gap_gw")])
    )
    full = selected.join(wide, "id", "left")
    pairs = F.array(
        F.struct(F.lit("gap_hse").alias("series"), F.col("gap_hse").alias("y")),
        F.struct(F.lit("gap_gw").alias("series"), F.col("gap_gw").alias("y")),
    )
    return full.select("id", F.col("gap").alias("x"), F.inline(pairs)).select("id", "series", "x", "y")


def gap_comparison_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest baseline gap among the compared materials and their number."""
    cmp_ = band_gap_comparison(spark, data_dir)
    return cmp_.agg(F.max("x").alias("max_gap"), F.count_distinct("id").alias("materials"))


def clean_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per known (material, key); conflicts quarantined, orphans counted."""
    t = Tables(spark, data_dir)
    clean, quarantine, orphans = properties.clean_key_values(*spread_by_id(t.number_key_values, t.systems))
    base = stage_dir(spark, data_dir, "clean_key_values")
    with joined_in_place(spark):
        write_parquet(quarantine, base + "/quarantine")
    write_parquet(orphans, base + "/orphans")
    return stored(spark, base + "/table", lambda: clean, reuse=False)


def key_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, id, key) pairs stored in two or more rows: repeats and conflicts."""
    t = Tables(spark, data_dir)
    return properties.key_value_conflicts(t.number_key_values, t.text_key_values)


def element_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each element is: materials containing it, their share of
    all materials, its mean fraction where present and its total count.

    Helps choose which element fractions are worth modelling."""
    ft = full_features(spark, data_dir)
    symbols = {c.column_name: c.source_name for c in ft.schema if c.source == "element"}
    if not symbols:
        return spark.createDataFrame([], "symbol string, materials bigint, share double, mean_fraction double, total_count double")
    total = Tables(spark, data_dir).systems.select("id").distinct().count()
    # Counts and fractions of a material lie in one row, so nothing is joined.
    wide = composition.composition_fractions(ft.wide, {c: f"_{i}" for i, c in enumerate(symbols)}, keep=list(symbols))
    cells = [
        F.struct(F.lit(s).alias("symbol"), col_ref(c).alias("count"), F.col(f"_{i}").alias("fraction"))
        for i, (c, s) in enumerate(symbols.items())
    ]
    joined = wide.select(F.inline(F.array(*cells)))
    present = F.col("count") > 0
    return joined.groupBy("symbol").agg(
        F.count_if(present).cast("long").alias("materials"),
        (F.count_if(present) / F.lit(float(total) if total else None)).alias("share"),
        F.avg(F.when(present, F.col("fraction"))).alias("mean_fraction"),
        F.sum(F.coalesce("count", F.lit(0.0))).alias("total_count"),
    )

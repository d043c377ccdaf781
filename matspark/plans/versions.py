"""Re-stored materials: one current record per unique_id and merged features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matspark.operators import features
from matspark.plans.features import full_features
from matspark.plans.store import exists, stage_dir, write_parquet
from matspark.sources.tables import Tables


def latest_versions(systems: DataFrame) -> DataFrame:
    """One row per unique_id: the record with the greatest (mtime, id) wins.

    The result depends only on the set of rows, so merging again, or in any
    order, gives the same table.
    """
    g = systems.groupBy("unique_id").agg(
        F.max(F.struct("mtime", "id")).alias("_w"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("ctime").alias("first_ctime"),
        F.collect_set("id").alias("_ids"),
    )
    return g.select(
        "unique_id",
        F.col("_w.id").alias("current_id"),
        "versions",
        F.array_sort(F.array_remove("_ids", F.col("_w.id"))).alias("superseded_ids"),
        "first_ctime",
        F.col("_w.mtime").alias("current_mtime"),
    )


def upsert_materials(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming records into a materials table keyed by unique_id,
    keeping each unique_id's latest record."""
    rows = incoming
    if existing is not None:
        # an id that returns replaces its older copy
        latest = Window.partitionBy("id").orderBy(F.desc_nulls_last("mtime"), F.desc("_new"))
        both = existing.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
        rows = both.withColumn("_nth", F.row_number().over(latest)).where("_nth = 1").drop("_nth", "_new")
    win = latest_versions(rows).select(F.col("current_id").alias("id"))
    return rows.join(win, "id", "left_semi")


def latest_material_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per unique_id; the current records are upserted into a
    materials table."""
    t = Tables(spark, data_dir)
    systems = t.systems
    base = stage_dir(spark, data_dir, "materials")
    path = base + "/table"
    existing = spark.read.parquet(path) if exists(spark, path + "/_SUCCESS") else None
    merged = upsert_materials(existing, systems)
    write_parquet(merged, base + "/next")
    nxt = spark.read.parquet(base + "/next")
    write_parquet(nxt, path)
    return latest_versions(systems)


def merge_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature cells of the current record of each unique_id; superseded
    records' features are removed from the merged feature table."""
    t = Tables(spark, data_dir)
    cur = latest_versions(t.systems).select("unique_id", F.col("current_id").alias("id"))
    ft = full_features(spark, data_dir)
    wide = ft.wide.join(cur, "id", "inner")
    base = stage_dir(spark, data_dir, "features_merged")
    write_parquet(wide, base + "/table")
    stored = spark.read.parquet(base + "/table")
    cells = features.wide_to_cells(stored.drop("unique_id"), ft.schema)
    return cells.join(stored.select("id", "unique_id"), "id").select(
        "unique_id", "id", "source", "feature", "num_value", "text_value"
    )

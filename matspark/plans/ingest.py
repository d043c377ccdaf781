"""Ingest and export jobs: typed copies, JSON properties, CSV round trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matspark.operators import features
from matspark.plans.clean import clean_dir, clean_table
from matspark.plans.features import full_features
from matspark.plans.store import exists, stage_dir, write_parquet
from matspark.sources import ingest
from matspark.sources.tables import DATABASE_TABLES, read_table

# Quotes are doubled inside quoted values, records may span lines, NULL is
# written as \N and the empty string as "", so both read back as written.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}


def ingest_materials_db(spark: SparkSession, data_dir: str, tables=DATABASE_TABLES) -> DataFrame:
    """Typed copies of the database tables with NaN as NULL, and a load report.

    Each table is checked against its declared schema first; a rerun
    overwrites the copies.
    """
    base = stage_dir(spark, data_dir, "ingest")
    report = []
    for name in tables:
        df = read_table(spark, data_dir, name, check=True)
        cleaned, _ = ingest.nan_to_null_columns(df)
        path = f"{base}/{name}"
        write_parquet(cleaned, path + "_staged")
        staged = spark.read.parquet(path + "_staged")
        rows_read = df.count()
        stats = staged.agg(F.sum("_nan").alias("nan"), F.count_distinct("id").alias("ids")).collect()[0]
        write_parquet(staged.drop("_nan"), path)
        written = spark.read.parquet(path).count()
        report.append((name, rows_read, int(written), int(stats["nan"] or 0), int(stats["ids"])))
    schema = "table_name string, rows_read bigint, rows_written bigint, nan_to_null bigint, distinct_ids bigint"
    write_parquet(spark.createDataFrame(report, schema).coalesce(1), base + "/_report")
    return spark.read.parquet(base + "/_report")


def ingest_json_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property rows read from each record's JSON document; bad documents quarantined."""
    systems = read_table(spark, data_dir, "systems")
    rows, bad = ingest.json_properties(systems)
    base = stage_dir(spark, data_dir, "json_properties")
    write_parquet(bad, base + "/quarantine")
    return rows


def write_features_csv(wide: DataFrame, path: str) -> None:
    """CSV with a header, id first; quotes doubled so any text survives.

    A text that begins with a backslash gets another one, so that the text
    ``\\N`` is not taken for NULL.
    """
    wide = _texts(wide, lambda c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(c))
    wide.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to every text column."""
    is_text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if c in is_text else F.col(f"`{c}`") for c in df.columns])


def read_features_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return _texts(reader.csv(path), lambda c: F.when(F.startswith(c, F.lit("\\")), F.substr(c, F.lit(2))).otherwise(c))


def export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table as CSV and return it read back, in cell form."""
    ft = full_features(spark, data_dir)
    base = stage_dir(spark, data_dir, "features_csv")
    write_features_csv(ft.wide, base)
    back = read_features_csv(spark, base, ft.wide.schema)
    return features.wide_to_cells(back, ft.schema)


def load_features(spark: SparkSession, candidates: list[tuple[str, str, str]]) -> tuple[str, DataFrame]:
    """The first readable of (name, path, format) candidates, with its name.

    Fails naming every candidate when none can be read.
    """
    errors = []
    for name, path, fmt in candidates:
        try:
            if fmt == "csv":
                df = read_features_csv(spark, path)
            else:
                df = spark.read.format(fmt).load(path)
            df.schema  # resolves the files now, so a broken source fails here
            return name, df
        except Exception as e:
            # Any failure to read moves on to the next source.
            errors.append(f"{name} ({path}): {type(e).__name__}")
    raise FileNotFoundError("no feature table could be read: " + "; ".join(errors))


def feature_sources(spark: SparkSession, data_dir: str) -> list[tuple[str, str, str]]:
    """(name, path, format) of the stored feature tables, best first; builds none."""
    return [
        ("clean", clean_dir(spark, data_dir) + "/table", "parquet"),
        ("full", stage_dir(spark, data_dir, "features_full") + "/table", "parquet"),
        ("csv", stage_dir(spark, data_dir, "features_csv"), "csv"),
    ]


def load_features_fallback(spark: SparkSession, data_dir: str, build: bool = True) -> DataFrame:
    """Which stored feature table is the best to be had (clean, full or CSV), with its size.

    Tables whose writing was not finished don't count. If there is none, the
    clean table is built first, or without ``build`` the job fails.
    """
    sources = feature_sources(spark, data_dir)
    finished = [s for s in sources if exists(spark, s[1] + "/_SUCCESS")]
    if build and not finished:
        clean_table(spark, data_dir)
    name, df = load_features(spark, finished or sources)
    rows = df.count()
    return spark.createDataFrame([(name, rows, len(df.columns))], "source string, rows bigint, columns int")


def profile_and_export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric key-value table, assemble the wide table and export
    it as CSV in one job; returns the profile."""
    from matspark.plans.audit import profile_number_key_values

    prof = profile_number_key_values(spark, data_dir)
    ft = full_features(spark, data_dir)
    write_features_csv(ft.wide, stage_dir(spark, data_dir, "features_csv"))
    return prof

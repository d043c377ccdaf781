"""Ingest: typed copies of the database tables and JSON property documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matspark.functions.columns import col_ref


def nan_to_null_columns(df: DataFrame) -> tuple[DataFrame, F.Column]:
    """NaN in every floating column becomes NULL; also returns a per-row
    count of changed cells."""
    cols, changed = [], []
    for f in df.schema.fields:
        ref = col_ref(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(ref, F.lit(None).cast(f.dataType)).alias(f.name))
            changed.append(F.isnan(ref).cast("long"))
        else:
            cols.append(ref)
    count = sum(changed[1:], changed[0]) if changed else F.lit(0).cast("long")
    return df.select(*cols, F.coalesce(count, F.lit(0)).alias("_nan")), count


JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def json_properties(systems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of each record's key-value JSON object as property rows.

    Returns ``(rows, quarantine)``. Numbers and the tokens NaN, Infinity and
    -Infinity become ``num_value`` (NaN as NULL), strings ``text_value``,
    booleans 1 or 0. Documents that are not JSON objects are quarantined.
    If a member name repeats, the last occurrence counts.
    """
    # inside a list, text behind the object is an error rather than ignored
    listed = F.from_json(F.concat(F.lit("["), "key_value_pairs", F.lit("]")), "array<map<string,variant>>", JSON_OPTIONS)
    whole = F.rlike("key_value_pairs", F.lit(r"^\s*\{[\s\S]*\}\s*$"))
    parsed = systems.select("id", whole.alias("whole"), listed.alias("l"))
    parsed = parsed.select("id", F.when(F.col("whole") & (F.size("l") == 1), F.get("l", F.lit(0))).alias("m"))
    bad = parsed.where(F.col("m").isNull()).select("id", F.lit("not_a_json_object").alias("reason"))
    entries = F.map_entries("m")
    keys = F.map_keys("m")
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), lambda k: k == e["key"]))
    rows = parsed.where(F.col("m").isNotNull()).select("id", F.inline(last))
    kind = F.schema_of_variant("value")
    is_text = kind == "STRING"
    is_bool = kind == "BOOLEAN"
    is_null = kind == "VOID"
    is_num = (
        kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    )
    num = (
        F.when(is_bool, F.try_variant_get("value", "$", "boolean").cast("double"))
        .when(is_num, F.try_variant_get("value", "$", "double"))
    )
    text = F.when(is_text, F.try_variant_get("value", "$", "string")).when(
        ~(is_text | is_bool | is_null | is_num), F.to_json("value")
    )
    out = rows.select(
        "id",
        "key",
        F.nanvl(num, F.lit(None).cast("double")).alias("num_value"),
        text.alias("text_value"),
    )
    return out, bad

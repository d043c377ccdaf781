"""Key-value properties: one trustworthy value per (material, key).

The numeric and text property tables are sparse rows ``(id, key, value)``.
Rows repeat, a pair may carry two different values, and some rows refer to
materials that no longer exist. Resolving a pair keeps its value when all
present values agree and marks it as a conflict otherwise, so that a pivot
never silently picks one of two disagreeing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matspark.functions.columns import nan_to_null, normalize_zero


def present_value(kv: DataFrame, numeric: bool) -> DataFrame:
    """``(id, key, value)`` with NaN as NULL and -0.0 as 0.0 for numbers."""
    if numeric:
        value = normalize_zero(nan_to_null("value"))
    else:
        value = F.col("value")
    return kv.select("id", "key", value.alias("value"))


def known_ids(kv: DataFrame, systems: DataFrame) -> DataFrame:
    """Rows whose id exists in ``systems`` (orphans removed)."""
    return kv.join(systems.select("id"), "id", "left_semi")


def orphan_rows(kv: DataFrame, systems: DataFrame) -> DataFrame:
    """Rows whose id has no row in ``systems``."""
    return kv.join(systems.select("id"), "id", "left_anti")


def resolve_pairs(kv: DataFrame, numeric: bool) -> DataFrame:
    """One row per (id, key): rows, distinct present values and the value.

    ``value`` is set when exactly one distinct present value exists and is
    NULL when there is none or when the pair is a conflict (two or more).
    """
    vals = present_value(kv, numeric)
    grouped = vals.groupBy("id", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("_v"),
    )
    return grouped.select(
        "id",
        "key",
        "rows",
        "distinct_values",
        F.when(F.col("distinct_values") == 1, F.col("_v")).alias("value"),
        (F.col("distinct_values") >= 2).alias("conflict"),
    )


def conflict_values(kv: DataFrame, resolved: DataFrame, numeric: bool) -> DataFrame:
    """The quarantine: every distinct value of each conflicting pair."""
    conflicts = resolved.where("conflict").select("id", "key")
    vals = present_value(kv, numeric).where(F.col("value").isNotNull())
    return vals.join(conflicts, ["id", "key"], "left_semi").distinct()


def clean_key_values(kv: DataFrame, systems: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned numeric key-value rows, their quarantine and the orphan count.

    Returns ``(clean, quarantine, orphans)``: ``clean`` has one row per kept
    (id, key) with the agreed value (NULL when none is present);
    ``quarantine`` lists conflicting pairs with all their values; ``orphans``
    is a one-row count of dropped orphan rows.
    """
    kept = known_ids(kv, systems)
    resolved = resolve_pairs(kept, numeric=True)
    clean = resolved.where(~F.col("conflict")).select("id", "key", "value")
    quarantine = conflict_values(kept, resolved, numeric=True)
    orphans = orphan_rows(kv, systems).agg(F.count(F.lit(1)).alias("orphan_rows"))
    return clean, quarantine, orphans


def key_value_conflicts(number_kv: DataFrame, text_kv: DataFrame) -> DataFrame:
    """(source, id, key) pairs stored in more than one row, orphans included.

    ``kind`` is 'repeat' when the rows agree (at most one distinct present
    value) and 'conflict' otherwise.
    """
    parts = []
    for source, kv, numeric in (("number", number_kv, True), ("text", text_kv, False)):
        r = resolve_pairs(kv, numeric).where(F.col("rows") >= 2)
        parts.append(
            r.select(
                F.lit(source).alias("source"),
                "id",
                "key",
                "rows",
                "distinct_values",
                F.when(F.col("distinct_values") <= 1, "repeat").otherwise("conflict").alias("kind"),
            )
        )
    return parts[0].unionByName(parts[1])


def distinct_keys(kv: DataFrame, max_keys: int = 10000) -> list[str]:
    """All distinct key strings, sorted by code point, with a size guard."""
    keys = [r["key"] for r in kv.select("key").where("key is not null").distinct().limit(max_keys + 1).collect()]
    if len(keys) > max_keys:
        raise ValueError(f"more than {max_keys} distinct keys; refusing to pivot")
    return sorted(keys, key=_code_point_key)


def _code_point_key(s: str) -> list[int]:
    return [ord(ch) for ch in s]


def code_point_sorted(values) -> list[str]:
    """Sort strings by Unicode code point, the order Spark uses for strings."""
    return sorted(values, key=_code_point_key)

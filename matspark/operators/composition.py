"""Composition: element lookup, element count columns and fractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matspark.functions.columns import col_ref
from matspark.operators.joins import broadcast_lookup


def map_elements(species: DataFrame, elements: DataFrame) -> DataFrame:
    """Attach symbol, mass and radius to each composition row by Z.

    Every species row is kept (repeats included); an unknown Z gets NULLs.
    The element table is a bounded lookup and is broadcast after a size check.
    """
    lookup = broadcast_lookup(elements.select("Z", "symbol", "mass", "covalent_radius"), "elements")
    return species.join(lookup, "Z", "left").select(
        "id", "Z", "n", "symbol", "mass", "covalent_radius"
    )


def element_counts(species: DataFrame, elements: DataFrame) -> DataFrame:
    """Average count per (id, symbol) over mapped rows, repeats included.

    Rows whose Z has no element are dropped. Orphan ids are kept; callers
    join to the material table.
    """
    mapped = map_elements(species, elements).where(F.col("symbol").isNotNull())
    return mapped.groupBy("id", "symbol").agg(F.avg("n").alias("count"))


def element_symbols(counts: DataFrame, max_elements: int = 10000) -> list[str]:
    """Symbols seen in the mapped composition rows, sorted by code point."""
    rows = counts.select("symbol").distinct().limit(max_elements + 1).collect()
    symbols = sorted(r["symbol"] for r in rows)
    if len(symbols) > max_elements:
        raise ValueError(f"more than {max_elements} element symbols")
    return symbols


def composition_cells(systems: DataFrame, counts: DataFrame, symbols: list[str]) -> DataFrame:
    """One row per systems id and symbol with the count.

    A material with some mapped composition gets 0 for absent elements; one
    with none gets NULL for every element.
    """
    wide = pivot_counts(counts, symbols, {s: s for s in symbols})
    joined = systems.select("id").join(wide, "id", "left")
    cells = F.array(
        *[
            F.struct(F.lit(s).alias("symbol"), F.col(f"`{s}`").alias("count"))
            for s in symbols
        ]
    )
    return joined.select("id", F.inline(cells))


def pivot_counts(counts: DataFrame, symbols: list[str], names: dict[str, str]) -> DataFrame:
    """Element counts pivoted to one column per symbol, absent elements 0.

    Only ids with at least one mapped composition row appear. The pivot runs
    on the symbol, reusing the (id, symbol) partitioning of the counts.
    """
    cols = [names[s] for s in symbols]
    wide = counts.groupBy("id").pivot("symbol", symbols).agg(F.first("count")).toDF("id", *cols)
    return wide.select("id", *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(c) for c in cols])


def composition_fractions(wide: DataFrame, names: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Fraction of each element in each material: id and one column an element.

    ``names`` maps the count columns of ``wide`` to the columns of the result.
    Missing counts are 0; a material whose counts sum to 0 gets 0 everywhere.
    The columns ``keep`` of ``wide`` stay beside the fractions as they are.
    """
    kept = [col_ref(c) for c in keep or []]
    counts = wide.select("id", *kept, F.array(*[F.coalesce(col_ref(c), F.lit(0.0)) for c in names]).alias("counts"))
    summed = counts.select("id", *kept, "counts", F.aggregate("counts", F.lit(0.0), lambda total, n: total + n).alias("total"))
    share = lambda i: F.coalesce(F.try_divide(F.col("counts")[i], F.col("total")), F.lit(0.0))
    return summed.select("id", *kept, *[share(i).alias(name) for i, name in enumerate(names.values())])

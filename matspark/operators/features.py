"""The wide per-material feature table: schema, assembly and cell form.

One row per material: the record's scalar fields, one double per numeric
property key, one string per text property key and one count per element.
Keys become column names, and the data holds names that differ only by
case (``A`` and ``a``); Spark resolves names case-insensitively by default,
so such names get a stable suffix before they become columns.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matspark.functions.columns import col_ref, nan_to_null, normalize_zero
from matspark.operators import composition, properties
from matspark.operators.joins import spread_by_id

# Scalar fields of a material record that enter the feature table, in order.
SYSTEM_FEATURES = [
    "ctime", "mtime", "pbc", "energy", "free_energy", "magmom",
    "charge", "natoms", "fmax", "smax", "volume", "mass",
]
INTEGER_SYSTEM_FEATURES = {"pbc", "natoms"}

# Descriptor columns (name in the descriptor table, name in the feature table).
DESCRIPTOR_FEATURES = [
    ("a", "a_cell"), ("b", "b_cell"), ("c", "c_cell"),
    ("alpha", "alpha"), ("beta", "beta"), ("gamma", "gamma"),
    ("volume", "volume_cell"), ("density_amu_per_A3", "density_amu_per_A3"),
    ("cn_mean", "cn_mean"), ("n_atoms", "n_atoms"),
]

ELEMENT_PREFIX = "el_"


@dataclass(frozen=True)
class FeatureColumn:
    position: int
    column_name: str
    source: str
    source_name: str
    data_type: str


class NameRegistry:
    """Hands out column names that are unique ignoring case.

    A name equal ignoring case to an earlier one gets '_2', then '_3', ...
    """

    def __init__(self, taken: list[str] | None = None):
        self._seen: set[str] = set()
        for t in taken or []:
            self._seen.add(t.lower())

    def claim(self, name: str) -> str:
        candidate = name
        k = 2
        while candidate.lower() in self._seen:
            candidate = f"{name}_{k}"
            k += 1
        self._seen.add(candidate.lower())
        return candidate


def feature_schema(
    number_keys: list[str],
    text_keys: list[str],
    symbols: list[str],
    with_descriptors: bool = True,
) -> list[FeatureColumn]:
    """Name and order every column of the wide table (plus descriptors)."""
    reg = NameRegistry()
    cols: list[FeatureColumn] = []

    def add(name: str, source: str, source_name: str, data_type: str) -> None:
        cols.append(FeatureColumn(len(cols), reg.claim(name), source, source_name, data_type))

    add("id", "id", "id", "bigint")
    for s in SYSTEM_FEATURES:
        add(s, "system", s, "bigint" if s in INTEGER_SYSTEM_FEATURES else "double")
    for k in properties.code_point_sorted(number_keys):
        add(k, "number", k, "double")
    for k in properties.code_point_sorted(text_keys):
        add(k, "text", k, "string")
    for s in properties.code_point_sorted(symbols):
        add(ELEMENT_PREFIX + s, "element", s, "double")
    if with_descriptors:
        for src, name in DESCRIPTOR_FEATURES:
            add(name, "descriptor", src, "bigint" if src == "n_atoms" else "double")
    return cols


def schema_frame(spark: SparkSession, schema: list[FeatureColumn]) -> DataFrame:
    rows = [asdict(c) for c in schema]
    st = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("source", T.StringType(), False),
            T.StructField("source_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame([tuple(r.values()) for r in rows], st)


def schema_from_rows(rows) -> list[FeatureColumn]:
    cols = [
        FeatureColumn(int(r["position"]), r["column_name"], r["source"], r["source_name"], r["data_type"])
        for r in rows
    ]
    return sorted(cols, key=lambda c: c.position)


@dataclass
class WideParts:
    """Inputs of the wide table, resolved but not yet joined."""

    schema: list[FeatureColumn]
    systems: DataFrame
    numbers: DataFrame  # resolved numeric pairs of known ids
    texts: DataFrame  # resolved text pairs of known ids
    counts: DataFrame  # element counts per (id, symbol), all ids


def learn_names(number_kv: DataFrame, text_kv: DataFrame, composed: DataFrame, max_keys: int = 10000):
    """Numeric keys, text keys and element symbols, learned in one job."""
    names = (
        number_kv.select(F.lit("number").alias("source"), F.col("key").alias("name"))
        .unionByName(text_kv.select(F.lit("text").alias("source"), F.col("key").alias("name")))
        .unionByName(composed.select(F.lit("element").alias("source"), F.col("symbol").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    rows = names.limit(3 * max_keys + 1).collect()
    out: dict[str, list[str]] = {"number": [], "text": [], "element": []}
    for r in rows:
        out[r["source"]].append(r["name"])
    for source, values in out.items():
        if len(values) > max_keys:
            raise ValueError(f"more than {max_keys} distinct {source} names; refusing to pivot")
    return out["number"], out["text"], out["element"]


def resolve_parts(
    systems: DataFrame,
    number_kv: DataFrame,
    text_kv: DataFrame,
    species: DataFrame,
    elements: DataFrame,
    max_keys: int = 10000,
) -> WideParts:
    """Learn keys and symbols, and resolve the property pairs of known ids."""
    number_keys, text_keys, symbols = learn_names(number_kv, text_kv, composition.map_elements(species, elements), max_keys)
    systems, number_kv, text_kv, species = spread_by_id(systems, number_kv, text_kv, species)
    counts = composition.element_counts(species, elements)
    schema = feature_schema(number_keys, text_keys, symbols, with_descriptors=False)
    numbers = properties.resolve_pairs(properties.known_ids(number_kv, systems), numeric=True)
    texts = properties.resolve_pairs(properties.known_ids(text_kv, systems), numeric=False)
    return WideParts(schema, systems, numbers, texts, counts)


def _pivot(resolved: DataFrame, names: dict[str, str], value_type: str) -> DataFrame:
    """(id, key, value) pairs, unique per (id, key), to one column per key.

    The pivot runs on the key itself, so its first phase reuses the (id, key)
    partitioning of the resolved pairs and only one more shuffle (by id)
    follows; columns are then renamed by position, which needs no name
    resolution for keys that differ only by case.
    """
    keys = list(names.keys())
    wide = resolved.groupBy("id").pivot("key", keys).agg(F.first("value"))
    wide = wide.toDF("id", *[names[k] for k in keys])
    return wide.select("id", *[col_ref(names[k]).cast(value_type).alias(names[k]) for k in keys])


def assemble_wide(parts: WideParts) -> DataFrame:
    """Left-join record scalars, numeric, text and element columns on id.

    Every systems id gets one row. NaN in record scalars becomes NULL.
    """
    by_source: dict[str, dict[str, str]] = {"number": {}, "text": {}, "element": {}}
    for c in parts.schema:
        if c.source in by_source:
            by_source[c.source][c.source_name] = c.column_name
    sys_cols = []
    for c in parts.schema:
        if c.source == "system":
            src = col_ref(c.source_name)
            if c.data_type == "double":
                sys_cols.append(normalize_zero(nan_to_null(src)).alias(c.column_name))
            else:
                sys_cols.append(src.cast(c.data_type).alias(c.column_name))
    wide = parts.systems.select("id", *sys_cols)
    if by_source["number"]:
        wide = wide.join(_pivot(parts.numbers, by_source["number"], "double"), "id", "left")
    if by_source["text"]:
        wide = wide.join(_pivot(parts.texts, by_source["text"], "string"), "id", "left")
    if by_source["element"]:
        symbols = list(by_source["element"].keys())
        el = composition.pivot_counts(parts.counts, symbols, by_source["element"])
        wide = wide.join(el, "id", "left")
    return wide.select(*[col_ref(c.column_name) for c in parts.schema])


def wide_to_cells(wide: DataFrame, schema: list[FeatureColumn], sources=("system", "number", "text", "element")) -> DataFrame:
    """Cell form: one row per id and feature, missing cells included.

    ``feature`` is the original key, symbol or field name, exact and
    case-sensitive; ``num_value`` holds numbers (NaN as NULL) and
    ``text_value`` strings.
    """
    structs = []
    for c in schema:
        if c.source not in sources:
            continue
        ref = col_ref(c.column_name)
        if c.data_type == "string":
            num, txt = F.lit(None).cast("double"), ref
        else:
            num, txt = nan_to_null(ref.cast("double")), F.lit(None).cast("string")
        structs.append(
            F.struct(
                F.lit(c.source).alias("source"),
                F.lit(c.source_name).alias("feature"),
                num.alias("num_value"),
                txt.alias("text_value"),
            )
        )
    if not structs:
        return wide.select("id").limit(0).select(
            "id",
            F.lit(None).cast("string").alias("source"),
            F.lit(None).cast("string").alias("feature"),
            F.lit(None).cast("double").alias("num_value"),
            F.lit(None).cast("string").alias("text_value"),
        )
    return wide.select("id", F.inline(F.array(*structs)))


def missing_fractions(wide: DataFrame, schema: list[FeatureColumn]) -> DataFrame:
    """Per feature column: missing cells (NULL, or NaN for doubles), the row
    count and their ratio. One aggregation pass over the wide table."""
    feats = [c for c in schema if c.source not in ("id",)]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(feats):
        ref = col_ref(c.column_name)
        miss = ref.isNull() if c.data_type != "double" else (ref.isNull() | F.isnan(ref))
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    row = wide.agg(*aggs)
    structs = F.array(
        *[
            F.struct(
                F.lit(c.source).alias("source"),
                F.lit(c.source_name).alias("feature"),
                F.lit(c.column_name).alias("column_name"),
                F.col(f"_m{i}").alias("missing"),
            )
            for i, c in enumerate(feats)
        ]
    )
    out = row.select(F.col("_total").alias("total"), F.inline(structs))
    return out.select(
        "source",
        "feature",
        "column_name",
        "missing",
        "total",
        F.try_divide(F.col("missing").cast("double"), F.col("total").cast("double")).alias("fraction"),
    )


def numeric_long(wide: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, x) rows of the present values of numeric columns."""
    if not columns:
        return wide.select(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("double").alias("x")).limit(0)
    structs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), nan_to_null(col_ref(c).cast("double")).alias("x")) for c in columns]
    )
    return wide.select(F.inline(structs)).where(F.col("x").isNotNull())

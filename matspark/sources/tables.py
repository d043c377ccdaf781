"""Raw database tables: declared schemas, checked reads and typed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SYSTEMS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("ctime", T.DoubleType()),
        T.StructField("mtime", T.DoubleType()),
        T.StructField("username", T.StringType()),
        T.StructField("numbers", T.BinaryType()),
        T.StructField("positions", T.BinaryType()),
        T.StructField("cell", T.BinaryType()),
        T.StructField("pbc", T.IntegerType()),
        T.StructField("masses", T.BinaryType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("free_energy", T.DoubleType()),
        T.StructField("magmom", T.DoubleType()),
        T.StructField("charge", T.DoubleType()),
        T.StructField("natoms", T.LongType()),
        T.StructField("fmax", T.DoubleType()),
        T.StructField("smax", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("mass", T.DoubleType()),
        T.StructField("key_value_pairs", T.StringType()),
    ]
)

NUMBER_KEY_VALUES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("id", T.LongType()),
    ]
)

TEXT_KEY_VALUES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("id", T.LongType()),
    ]
)

SPECIES_SCHEMA = T.StructType(
    [
        T.StructField("Z", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("id", T.LongType()),
    ]
)

ELEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("Z", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("mass", T.DoubleType()),
        T.StructField("covalent_radius", T.DoubleType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("args", T.ArrayType(T.StringType())),
    ]
)

SCALAR_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("natoms", T.LongType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("mass", T.DoubleType()),
    ]
)

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "systems": SYSTEMS_SCHEMA,
    "number_key_values": NUMBER_KEY_VALUES_SCHEMA,
    "text_key_values": TEXT_KEY_VALUES_SCHEMA,
    "species": SPECIES_SCHEMA,
    "elements": ELEMENTS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "scalar_catalog": SCALAR_CATALOG_SCHEMA,
}

DATABASE_TABLES = ("systems", "number_key_values", "text_key_values", "species")


class SchemaMismatch(ValueError):
    """A table file whose columns or types differ from the declared ones."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, df: DataFrame, declared: T.StructType) -> None:
    """Fail naming the table when a column is absent or has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = [c for c in actual if c not in {f.name for f in declared.fields}]
    if extra:
        problems.append("unexpected columns " + ", ".join(extra))
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table; with ``check`` the declared schema is enforced.

    Columns come back in declared order, so later jobs can rely on it.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    declared = DECLARED_SCHEMAS.get(name)
    if declared is None:
        return df
    if check:
        check_schema(name, df, declared)
    return df.select(*[f.name for f in declared.fields])


class Tables:
    """Lazy accessors for the raw tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

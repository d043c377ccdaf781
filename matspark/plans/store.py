"""Written tables: stage outputs stored below the shared checkpoint folder.

A stage writes its table once per input and later stages read it back, as
the pipeline's files do between steps. Reading a written table also cuts
the lineage, so a lost executor recomputes from the table, not from the
raw input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matspark.session import code_tag, input_tag, location_tag, ship_package, work_dir

RAW_TABLES = ("systems", "number_key_values", "text_key_values", "species", "elements", "requests", "scalar_catalog")


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def exists(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, path)


def stage_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one stage's outputs, specific to the input folder."""
    ship_package(spark)
    return work_dir(spark, "runs", f"{input_tag(spark, data_dir, RAW_TABLES)}-{code_tag()}", *parts)


def stream_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for the checkpoint and output of a stream over the tables in ``data_dir``.

    It depends on the job and the place of the tables only, so a stream goes on
    where it stopped when new files arrive.
    """
    ship_package(spark)
    return work_dir(spark, "streams", location_tag(spark, data_dir), job)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Lets tables that are dealt by some of the columns they are joined on stay where they are."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    reuse: bool = True,
) -> DataFrame:
    """Read the table at ``path`` if a complete copy exists, else build and
    write it first. The written copy is what callers get back."""
    if not (reuse and exists(spark, path + "/_SUCCESS")):
        write_parquet(build(), path)
    return spark.read.parquet(path)


def numbered(df: DataFrame, order: list, name: str, path: str) -> DataFrame:
    """``df`` with a column ``name`` that counts its rows from 1 in ``order``.

    The rows are written to ``path`` in order, in as many partitions as their
    size needs; only the partitions' row counts are summed up in one place.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    write_parquet(ranged.withColumn("_place", F.monotonically_increasing_id()), path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    nth = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(before), "_part").withColumn(name, nth).drop("_part", "_place", "_before")

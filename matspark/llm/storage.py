"""Intermediate tables of the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matspark.session import ensure_checkpoint_dir, ship_package


def new_folder(spark: SparkSession, label: str) -> str:
    """The name of a folder not used before, below the shared checkpoint folder."""
    ship_package(spark)
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/matspark/llm/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from the stored rows: they are computed once, and
    a lost executor costs only its own tasks.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for tables that no later step reads; it goes at the end."""
    path = new_folder(spark, label)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. The result of every
stage is stored and read again, so a stage is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matspark.llm.lines import drop_repeated_lines
from matspark.llm.near_duplicates import near_duplicate_groups
from matspark.llm.packing import pack
from matspark.llm.queries import tokenizer_file
from matspark.llm.repetition import judge_repetition
from matspark.llm.secrets import mask_secrets
from matspark.llm.storage import written
from matspark.sources.tables import table_path


def _with_length(docs: DataFrame) -> DataFrame:
    """Keep ``n_chars``, where there is one, true to a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short documents and those that mostly repeat themselves."""
    return judge_repetition(docs, into="__quality").where("__quality.kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out repeated lines, and documents that have nothing else."""
    return _with_length(drop_repeated_lines(docs).where(F.rlike("text", F.lit(r"\S"))))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near equal ones.

    Rows without an id can't be told from others of their group and stay.
    """
    others = near_duplicate_groups(docs).where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by their kind."""
    return _with_length(mask_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2,048, as pieces of documents."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), length=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("secret masking", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""The text, page and vector jobs, each over a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matspark.llm.archive import archived
from matspark.llm.extraction import extract_main_text
from matspark.llm.lines import drop_repeated_lines
from matspark.llm.near_duplicates import near_duplicate_groups
from matspark.llm.neighbours import nearest
from matspark.llm.packing import pack
from matspark.llm.phrases import collocations
from matspark.llm.pieces import decode_texts, encode_texts
from matspark.llm.repetition import judge_repetition
from matspark.llm.secrets import find_secrets
from matspark.llm.sharding import balanced_shards
from matspark.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, line and repeat figures of each document, and whether it is kept."""
    judged = judge_repetition(_read(spark, data_dir, "documents").select("doc_id", "text"))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "passage_chars", "longest_passage"]
    return judged.select("doc_id", *[f"quality.{f}" for f in figures])


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one, and how many went."""
    return drop_repeated_lines(_read(spark, data_dir, "documents").select("doc_id", "text"), counts=True)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in 24 shards of near equal size."""
    placed = balanced_shards(_read(spark, data_dir, "documents"), shards=24)
    none = F.lit(None).cast("int")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none.alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others, by cosine, of every vector whose id is divisible by 50."""
    return nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near equal texts that each document belongs to."""
    return near_duplicate_groups(_read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_main_text(_read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archive of all web pages holds of each, read back from its files."""
    records = archived(_read(spark, data_dir, "pages"), captured="2024-01-01T00:00:00Z", payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "index_part", "index_line")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, with a digest of the three basic kinds."""
    found = find_secrets(_read(spark, data_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_joined(of("assign", "access", "hex")), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_texts(_read(spark, data_dir, "documents").select("doc_id", "text"), model)
    both = decode_texts(encoded, model, into="decoded")
    return both.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = pack(_read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most closely."""
    return collocations(_read(spark, data_dir, "documents"), least=10, longest=3, top=2000)

"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .close_vectors import close_vectors
from .filter_audit import audit, document_failures
from .language import identify, page_captures
from .mixing import mix
from .near_duplicates import near_duplicates
from .packing import pack
from .quality import judge
from .repeated_lines import remove_repeated_lines
from .sharding import shard
from .surrogates import replace_private


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer_path() -> str:
    """The tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = pack(_table(spark, data_dir, "documents"), word_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 85 % or more."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mixture with source weights 5, 2 and 1 takes."""
    mixed = mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and web page; documents come with their source as host."""
    documents = _table(spark, data_dir, "documents")
    none = F.lit(None).cast("string")
    texts = documents.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", none.alias("declared"), none.alias("suffix"), F.col("source").alias("host"))
    pages = page_captures(_table(spark, data_dir, "pages")).withColumn("doc_id", F.lit(None).cast("long"))
    return identify(texts.unionByName(pages), documents.select("text", "lang"), ["doc_id", "page_id"])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one: exactly, or within two edits from 40 bytes on."""
    return remove_repeated_lines(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return close_vectors(_table(spark, data_dir, "embeddings"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, perplexity and verdict of every document."""
    return judge(_table(spark, data_dir, "documents"))


def documents_without_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets.

    The key comes from SURROGATE_KEY. Without it every run draws its own, and
    surrogates of different runs don't agree.
    """
    return replace_private(_table(spark, data_dir, "documents"), os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove per language, at each step of all their orders."""
    failures = document_failures(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return audit(failures, ["A", "B", "C", "D", "E"], ["good", "toxic"])


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document: 24 shards of equally many rows, alike in source, language and length."""
    text = F.coalesce("text", F.lit(""))
    return shard(_table(spark, data_dir, "documents"), ["source", "lang", "n_chars"], 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

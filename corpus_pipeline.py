"""From raw documents to packed training sequences.

Each stage is a function ``(spark, docs, data_dir)`` of the documents that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.llm.language import identify
from peerscore.llm.mixing import draw_key, mix
from peerscore.llm.near_duplicates import near_duplicates
from peerscore.llm.packing import pack
from peerscore.llm.queries import word_tokenizer_path
from peerscore.llm.repeated_lines import remove_repeated_lines
from peerscore.storage import run_folder, stored, temporary_tables


def _whole(docs: DataFrame, key: Column) -> DataFrame:
    """``key`` and the documents as one column, so that no name of theirs clashes."""
    return docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told from their text and source.

    Null, empty and blank texts have none and go. Rows alike in id and text are judged alike.
    """
    key, none = F.xxhash64("doc_id", "text"), F.lit(None).cast("string")
    captures = docs.select(key.alias("key"), "text", none.alias("declared"), none.alias("suffix"), F.col("source").alias("host"))
    rejected = stored(identify(captures, docs.select("text", "lang"), ["key"]).where("not kept").select("key").distinct())
    return _whole(docs, key).join(rejected, "key", "left_anti").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing remains go.

    Null texts and texts that lose no line stay as they are.
    """
    whole = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    cleaned = remove_repeated_lines(whole).where("n_removed = 0 or trim(text) <> ''")
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return cleaned.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group with a similarity of 80 % or more; rows that repeat one go too.

    Documents without words, with a null text for instance, are in no group and stay.
    """
    groups = stored(near_duplicates(docs, percent=80))
    single = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    dropped = stored(single.where("not kept").select("doc_id"))
    repeated = stored(single.where("kept and rows > 1").select("doc_id"))
    first = docs.join(dropped, "doc_id", "left_anti")
    once = first.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the mixture of sources, as many times as it takes them.

    Documents without a source are a source of their own.
    """
    copies = mix(docs).groupBy("key").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    return _whole(docs, draw_key("doc_id", "text", "source")).join(copies, "key").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the pieces that make up sequences of 4096 tokens. A null or empty text is a document of one token."""
    return pack(docs, word_tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = run_folder(spark)
        with temporary_tables(spark):
            kept = stage(spark, docs, data_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)

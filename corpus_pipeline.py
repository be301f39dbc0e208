"""Cleaning and encoding a text corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps. Its
result is written as Parquet and read again as the input of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlens.llm import bpe, contamination, language, lines, minhash
from sheetlens.llm.jobs import default_vocabulary
from sheetlens.plans.tables import load
from sheetlens.session import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts far from every learned language.

    Documents without a language label get the predicted one. Without a single
    label there is nothing to compare with, and only empty texts are dropped.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language.identify_language(docs, language.learn_languages(docs))
    return found.where("not lang_rejected").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete line blocks that an earlier document holds; drop texts of which nothing is left.

    Null and empty texts had nothing to lose and stay.
    """
    cleaned = lines.remove_repeated_lines(docs)
    changed = F.col("n_lines_removed") > 0
    cleaned = cleaned.where(~changed | (F.col("n_lines_removed") < F.col("n_lines")))
    return cleaned.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, with the smallest id.

    An id may be repeated: each of its texts is judged by itself, and of rows with
    the same id and words one stays. Rows without an id or a word all stay.
    """
    keys = ["doc_id", "text_key"]
    dropped = minhash.grouped_texts(docs).where("doc_id is not null and not (kept and chosen)").select(*keys).distinct()
    rest = docs.withColumn("text_key", minhash.text_key(F.col("text"))).join(dropped, keys, "left_anti")
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("text"))
    return rest.withColumn("copy", copy).where("copy = 1 or doc_id is null or text_key is null").select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts hold none."""
    found = contamination.find_benchmark_passages(docs, load(spark, tables_dir, "benchmark"))
    return found.where("size(items) = 0").select(*COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, with whether they decode to its text.

    A null or empty text has no ids and decodes to an empty text. Repeated rows stay.
    """
    encoded = bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), default_vocabulary())
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Named corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm import bpe, contamination, filter_audit, hilbert, host_trust, language, lines, minhash, periodic_runs, quality, scanned_bpe, training_order, vectors
from sheetlens.plans.tables import load
from sheetlens.session import scratch_path

ALLOWED_HOSTS = ("example.net/en/", "org/fr/")
BLOCKED_HOSTS = ("net/", "example.com/de/")
SHARDS = 16
TRAINING_ORDER_KEY = 20240607


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_ranks() -> str:
    """The same vocabulary as a file of ranks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(n: int) -> Column:
    """A stable fold of the documents by their id, to hold some out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def _whole_share(a: Column, b: Column) -> Column:
    """``a / b`` rounded down, in integers."""
    return F.call_function("div", a, b)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each group to keep."""
    return minhash.near_duplicates(load(spark, tables_dir, "documents"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page with the verdict on its URL."""
    pages = host_trust.judge_urls(load(spark, tables_dir, "pages"), ALLOWED_HOSTS, BLOCKED_HOSTS)
    return pages.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels is held out."""
    docs = load(spark, tables_dir, "documents")
    if docs.isEmpty():  # nothing to learn from, and nothing to score
        return spark.createDataFrame([], "doc_id long, held_out boolean, score double, predicted int")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = quality.learn_quality(docs, load(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors, with the one of each group to keep."""
    return vectors.near_duplicate_vectors(load(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of learning."""
    docs = load(spark, tables_dir, "documents")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, lang_pred string, score double, lang_rejected boolean")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stems from benchmark items, and which items."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(docs, load(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span["n_words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, default_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_rank_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by token ranks and decoded again, as counts and digests."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return scanned_bpe.encode_texts(docs, default_ranks(), decode=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds."""
    cleaned = lines.remove_repeated_lines(load(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_lines_removed")


def removed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold, and the numbers of the lines it lost."""
    cleaned = lines.remove_repeated_lines(load(spark, tables_dir, "documents"), numbers=True)
    return cleaned.select("doc_id", "text", "n_lines", lines.NUMBERS)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document, in 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"
    )
    placed = hilbert.assign_shards(docs, by=["lang", "source", "size"], tie_breakers=["text_crc32", "doc_id"], n_shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def training_order_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as token shards in training order; where each part of them lies."""
    shards = training_order.write_token_shards(
        load(spark, tables_dir, "documents"), scratch_path(spark, "token-shards"), default_vocabulary(), TRAINING_ORDER_KEY
    )
    return shards.index


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with most repeats, and digests.

    The run with most repeats has the greatest length for its period; of equal ones the
    first, and then the one with the smaller period.
    """
    found = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))

    def order(a: Column, b: Column) -> Column:
        # Compare length / period without rounding; the runs are sorted by start and period.
        more, fewer = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(more > fewer, -1).when(more < fewer, 1).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(
            F.signum(a["period"] - b["period"]).cast("int")
        )

    most = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")))
    text = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most["start"].alias("start"),
        most["length"].alias("length"),
        most["period"].alias("period"),
        _whole_share(1000 * most["length"], most["period"]).alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes from every source, in every order of the filters."""
    return filter_audit.audit_text_filters(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))

"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    benchmark_overlap, fingerprints, language, lexical_search, licenses,
    source_divergence, warc,
)
from shelfwise.session import fresh_shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """A repeatable split of the documents: crc32 of the id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices found in each document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, by a model that has not seen a
    third of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", id_remainder(3) == 1)
    model = language.train_language_model(docs.filter("not held_out"))
    return language.predict_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness."""
    return fingerprints.compare_edits(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to web archives and read back."""
    path = fresh_shared_folder(spark, "archives")
    warc.write_warc(table(spark, folder, "pages"), path)
    records = warc.read_warc(spark, path).filter(F.col("record_type").isin("response", "revisit"))
    return records.select(
        F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"), "record_type",
        F.regexp_extract("refers_to", r"(-?\d+)$", 1).cast("long").alias("refers_to"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's vocabulary departs from the others of its language."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    found = benchmark_overlap.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

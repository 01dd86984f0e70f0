"""Corpus jobs over a folder of tables: each takes (spark, root) and returns one row per document or page."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.llm import decontamination, exact_dedup, html_text, licenses, mixing, near_dedup, pseudonyms, quality, repeated_passages, toxicity, vector_codes


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of one and a half times the corpus, sources weighted 5, 2, 1."""
    return mixing.mix(_table(spark, root, "documents")).select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark")).drop("spans")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that stand in a passage of an earlier document."""
    size = lambda s: s["end"] - s["start"]
    return repeated_passages.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(F.transform("spans", size), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return quality.score_quality(docs, _table(spark, root, "labels")).drop("text")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each document on two-word shingles."""
    return near_dedup.near_groups(_table(spark, root, "documents"), shingle_words=2)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of each document and the one that stays."""
    return exact_dedup.exact_groups(_table(spark, root, "documents"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of each document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal values replaced under the secret key in ``spark.barvault.pseudonym.key``.

    Where the session sets none, each run draws its own key: values stay linked
    within the run, and nobody can undo them.
    """
    key = spark.conf.get("spark.barvault.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_table(spark, root, "documents"), key)


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Eight-part code of each embedding, with its error and the summed error of its label."""
    codes, books = vector_codes.encode(_table(spark, root, "embeddings"))
    return vector_codes.with_label_error(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))

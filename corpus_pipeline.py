"""The training-corpus pipeline: filter, deduplicate, decontaminate and mix the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barvault.llm.decontamination import drop_contaminated
from barvault.llm.exact_dedup import drop_exact_copies
from barvault.llm.mixing import mix
from barvault.llm.near_dedup import drop_near_copies
from barvault.llm.quality import keep_good
from barvault.llm.text import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def dedupe_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def dedupe_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the mix takes, each with its number of copies."""
    return mix(docs).where("copies > 0")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedupe_exact),
    ("near_dedup", dedupe_near),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""Shared column expressions and staging for corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.session import fresh_folder

SPACES = " \t\n\x0b\x0c\r"
SPACED_WORD = r"[^\x20\x09-\x0D]+"
ALNUM_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"  # Letters first: most characters are settled by the first range.


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; NULL counts as empty text."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def alnum_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(ALNUM_WORD), F.lit(0))


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so later steps do not recompute it."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, limit: int = 200_000) -> DataFrame:
    """Mark a staged table for broadcast when it has at most ``limit`` rows; otherwise leave the join to shuffle."""
    return F.broadcast(df) if df.count() <= limit else df

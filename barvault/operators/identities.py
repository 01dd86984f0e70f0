"""Who an exchange code named on a day, from the stored identifier history.

A code may pass from one company to another. Facts about a code are therefore
resolved for their own day. Each distinct code and day is looked up once, however
many facts share it, so a code with very many events costs as many lookups as it
has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.functions.codes import clean_code


def exchange_symbols(identifiers: DataFrame) -> DataFrame:
    """Distinct (ts_code, instrument_uid, valid_from, valid_to) of all providers' exchange symbols."""
    return (identifiers.filter(F.col("identifier_type") == "EXCHANGE_SYMBOL")
            .select(clean_code(F.col("identifier")).alias("ts_code"), "instrument_uid", "valid_from", "valid_to")
            .filter(F.col("ts_code").isNotNull()).distinct())


def resolve_instruments(facts: DataFrame, identifiers: DataFrame, day: str) -> DataFrame:
    """Add ``status`` and ``instrument_uid`` for each fact's ``ts_code`` on its ``day``.

    ``status`` is the first that applies: unknown (the code was never registered),
    no_date, not_valid (nobody held it that day), ambiguous (several instruments did)
    or resolved; only then is ``instrument_uid`` given. Both bounds of a range count.
    """
    held = exchange_symbols(identifiers).withColumnRenamed("ts_code", "of_code")
    holds = (F.col("of_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("of_day") <= F.col("valid_to")))
    holder = F.when(holds, F.col("instrument_uid"))
    looked_up = (facts.select(F.col("ts_code").alias("asked"), F.col(day).alias("of_day")).distinct()
                 .join(held, F.col("asked") == F.col("of_code"), "left")
                 .groupBy("asked", "of_day").agg(F.count("of_code").alias("known"), F.min(holder).alias("first"), F.max(holder).alias("last")))
    status = (F.when(F.col("known") == 0, "unknown").when(F.col("of_day").isNull(), "no_date")
              .when(F.col("first").isNull(), "not_valid").when(F.col("first") != F.col("last"), "ambiguous").otherwise("resolved"))
    answers = looked_up.select("asked", "of_day", status.alias("status"),
                               F.when(F.col("first") == F.col("last"), F.col("first")).alias("instrument_uid"))
    same = facts["ts_code"].eqNullSafe(answers["asked"]) & facts[day].eqNullSafe(answers["of_day"])
    return facts.join(answers, same).drop("asked", "of_day")

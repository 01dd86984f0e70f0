"""Reconciliation of the legacy bar store against its canonical copy.

Every check compares whole tables with set operations, anti-joins and
per-key or per-date aggregates; none collects rows to the driver. Sums are
taken over decimals so the result does not depend on how rows are split
across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions.dates import parse_date

MEASURE_PAIRS = [("open", "open"), ("high", "high"), ("low", "low"), ("close", "close"),
                 ("vol", "volume"), ("amount", "turnover")]


def exact_sum(col: str | Column) -> Column:
    """Sum of a double column computed over decimals (partition-independent), back as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,9)")).cast("double")


def canonical_copy(migrated: DataFrame) -> DataFrame:
    """The rows of ``migrate_bars`` that would be written (not blocked)."""
    return migrated.filter(F.col("blocked_reason").isNull())


def _check(name: str, left: Column, right: Column, passed: Column) -> list:
    return [F.lit(name).alias("check_name"), left.cast("long").alias("left_value"),
            right.cast("long").alias("right_value"), passed.alias("passed")]


def reconcile_counts(bars: DataFrame, copy: DataFrame, manifest: DataFrame) -> DataFrame:
    """rows_equal (store, copy, manifest) and no_duplicate_keys in the copy."""
    n_bars = bars.select(F.count(F.lit(1))).scalar()
    n_manifest = manifest.select(F.max("row_count")).scalar()
    agg = copy.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.struct("ts_code", "trade_date", "adjustment_type")).alias("keys"))
    rows_equal = agg.select(*_check("rows_equal", n_bars, F.col("rows"),
                                    (n_bars == F.col("rows")) & (F.col("rows") == n_manifest)))
    no_dups = agg.select(*_check("no_duplicate_keys", F.col("rows"), F.col("keys"),
                                 F.col("rows") - F.col("keys") == 0))
    return rows_equal.unionByName(no_dups)


def _set_check(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Members on one side only, counted in one pass: a full outer join of the two
    distinct sets (NULL members compare equal) and one aggregate over it."""
    cols = left.columns
    l_side = left.distinct().select(*[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("in_l"))
    r_side = right.distinct().select(*[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("in_r"))
    cond = None
    for c in cols:
        eq = F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
        cond = eq if cond is None else cond & eq
    counted = l_side.join(r_side, cond, "full").agg(
        F.count_if(F.col("in_r").isNull()).cast("long").alias("only_left"),
        F.count_if(F.col("in_l").isNull()).cast("long").alias("only_right"))
    return counted.select(F.lit(name).alias("check_name"), "only_left", "only_right",
                          ((F.col("only_left") == 0) & (F.col("only_right") == 0)).alias("passed"))


def reconcile_sets(bars: DataFrame, copy: DataFrame, mapping: DataFrame, manifest: DataFrame) -> DataFrame:
    """dates_equal, symbols_equal and mapping_size between the store, the copy and the mapping."""
    bar_dates = bars.select(parse_date(F.col("trade_date")).alias("d")).filter(F.col("d").isNotNull()).distinct()
    copy_dates = copy.select(F.col("trade_date").alias("d")).distinct()
    symbols = mapping.select("ts_code").distinct()
    bar_codes = bars.select("ts_code").distinct()
    n_map = mapping.select(F.count(F.lit(1))).scalar()
    n_codes = manifest.select(F.max("distinct_ts_codes")).scalar()
    size_check = bars.sparkSession.range(1).select(
        F.lit("mapping_size").alias("check_name"), F.abs(n_map - n_codes).cast("long").alias("only_left"),
        F.lit(0).cast("long").alias("only_right"), (n_map == n_codes).alias("passed"))
    return (_set_check("dates_equal", bar_dates, copy_dates)
            .unionByName(_set_check("symbols_equal", symbols, bar_codes))
            .unionByName(size_check))


def _close(a: Column, b: Column, tol: float) -> Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(tol) * F.abs(a)
    return both_null | F.coalesce(near, F.lit(False))


def reconcile_totals(bars: DataFrame, copy: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Per normalised date: counts and volume/turnover sums of store and copy, within ``tol``."""
    legacy = (bars.withColumn("d", parse_date(F.col("trade_date"))).filter(F.col("d").isNotNull())
              .groupBy(F.col("d").alias("trade_date")).agg(
                  F.count(F.lit(1)).cast("long").alias("legacy_rows"), exact_sum("vol").alias("legacy_vol"),
                  exact_sum("amount").alias("legacy_amount")))
    canon = copy.groupBy("trade_date").agg(
        F.count(F.lit(1)).cast("long").alias("canonical_rows"), exact_sum("volume").alias("canonical_vol"),
        exact_sum("turnover").alias("canonical_amount"))
    j = legacy.join(canon, "trade_date", "full")
    passed = (F.coalesce(F.col("legacy_rows") == F.col("canonical_rows"), F.lit(False))
              & _close(F.col("legacy_vol"), F.col("canonical_vol"), tol)
              & _close(F.col("legacy_amount"), F.col("canonical_amount"), tol))
    return j.select("trade_date", "legacy_rows", "canonical_rows", "legacy_vol", "canonical_vol",
                    "legacy_amount", "canonical_amount", passed.alias("passed"))


def reconcile_rows(bars: DataFrame, copy: DataFrame) -> DataFrame:
    """Keys that differ between store and copy: missing, extra, duplicate, changed, newly_null."""
    legacy = (bars.withColumn("d", parse_date(F.col("trade_date"))).filter(F.col("d").isNotNull())
              .groupBy("ts_code", F.col("d").alias("trade_date")).agg(
                  F.count(F.lit(1)).alias("l_n"),
                  *[F.first(a).alias(f"l_{a}") for a, _ in MEASURE_PAIRS]))
    canon = copy.groupBy("ts_code", "trade_date").agg(
        F.count(F.lit(1)).alias("c_n"), *[F.first(b).alias(f"c_{b}") for _, b in MEASURE_PAIRS])
    j = legacy.join(canon, ["ts_code", "trade_date"], "full")
    changed = F.lit(False)
    newly_null = F.lit(False)
    for a, b in MEASURE_PAIRS:
        la, cb = F.col(f"l_{a}"), F.col(f"c_{b}")
        changed = changed | (~la.eqNullSafe(cb) & ~(la.isNotNull() & cb.isNull()))
        newly_null = newly_null | (la.isNotNull() & cb.isNull())
    status = (F.when(F.col("c_n").isNull(), F.lit("missing"))
              .when(F.col("l_n").isNull(), F.lit("extra"))
              .when(F.col("l_n") > 1, F.lit("duplicate"))
              .when(changed, F.lit("changed"))
              .when(newly_null, F.lit("newly_null")))
    return j.select("ts_code", "trade_date", status.alias("status")).filter(F.col("status").isNotNull())

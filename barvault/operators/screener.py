"""Dividend screener: screen, score, rank and summarise Hong Kong tickers per date.

The screen has two stages: every failed basic rule is listed; only when none
failed, and the stock is not a financial, are the two cash-flow rules tested.
Scores are piecewise-linear sub-scores combined with fixed weights. Both the
thresholds and the weights are parameters (``Criteria``, ``Weights``).

Per-date reports order stocks in document order: score descending, then
ticker ascending. Ranking windows run over one date's scored stocks (one row
per ticker), never over a whole fact table.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.operators.ranking import with_positions


@dataclass(frozen=True)
class Criteria:
    """Screen thresholds; bounds are inclusive. Market cap is in units of 1e8 HKD."""
    min_dividend_yield: float = 3.5
    max_dividend_yield: float = 12.0
    min_payout_ratio: float = 0.1
    max_payout_ratio: float = 0.9
    min_consecutive_years: int = 5
    min_market_cap_yi: float = 100.0
    min_fcf_positive_years: int = 2
    min_coverage: float = 1.0


@dataclass(frozen=True)
class Weights:
    yield_: float = 0.30
    consistency: float = 0.25
    coverage: float = 0.25
    quality: float = 0.10
    valuation: float = 0.10


# Reason texts of the screen, in rule order (the dashboard shows them as is).
REASON_MISSING = "info缺失"
REASON_YIELD_LOW = "股息率不足"
REASON_YIELD_HIGH = "股息率过高"
REASON_PAYOUT_LOW = "派息过低"
REASON_PAYOUT_HIGH = "派息过高"
REASON_YEARS = "连续派息年数不足"
REASON_CAP = "市值不足"
REASON_FCF = "FCF为正年数不足"
REASON_COVERAGE = "现金流覆盖不足"

# Tiers from the top: name, emoji and the lowest score of the tier.
TIERS = [("优秀", "🟢", 75.0), ("稳健", "🟡", 60.0), ("观察", "🟠", 45.0), ("关注", "🔴", None)]
FLAG_DIVIDEND_CUT = "近5年派息削减"
REASON_SEPARATOR = "；"


def screen_stocks(metrics: DataFrame, c: Criteria = Criteria()) -> DataFrame:
    """Each metrics row with its outcome (passed, near_miss, error) and reasons."""
    y, p, yrs, cap = F.col("ttm_yield"), F.col("payout_ratio"), F.col("consecutive_years"), F.col("market_cap_yi")
    stage1 = F.array_compact(F.array(
        F.when(y.isNull() | (y < c.min_dividend_yield), F.lit(REASON_YIELD_LOW))
        .when(y > c.max_dividend_yield, F.lit(REASON_YIELD_HIGH)),
        F.when(p.isNull() | (p < c.min_payout_ratio), F.lit(REASON_PAYOUT_LOW))
        .when(p > c.max_payout_ratio, F.lit(REASON_PAYOUT_HIGH)),
        F.when(yrs.isNull() | (yrs < c.min_consecutive_years), F.lit(REASON_YEARS)),
        F.when(cap < c.min_market_cap_yi, F.lit(REASON_CAP))))
    fcf, cov = F.col("fcf_positive_years"), F.col("coverage_ratio")
    stage2 = F.array_compact(F.array(
        F.when(fcf.isNull() | (fcf < c.min_fcf_positive_years), F.lit(REASON_FCF)),
        F.when(cov.isNull() | (cov < c.min_coverage), F.lit(REASON_COVERAGE))))
    financial = F.coalesce(F.col("is_financial"), F.lit(False))
    reasons = (F.when(cap.isNull(), F.array(F.lit(REASON_MISSING)))
               .when(F.size(stage1) > 0, stage1)
               .when(~financial, stage2)
               .otherwise(F.array().cast("array<string>")))
    outcome = (F.when(cap.isNull(), F.lit("error"))
               .when(F.size(F.col("reasons")) > 0, F.lit("near_miss"))
               .otherwise(F.lit("passed")))
    return metrics.withColumn("reasons", reasons).withColumn("outcome", outcome)


def lin(x: Column, a: float, b: float) -> Column:
    """100·(x−a)/(b−a) clamped to 0..100 (NULL stays NULL)."""
    v = (x - F.lit(a)) * 100.0 / F.lit(b - a)
    return F.when(x.isNotNull(), F.least(F.greatest(v, F.lit(0.0)), F.lit(100.0)))


def tier_of(score: Column) -> Column:
    expr = None
    for name, _, low in TIERS:
        cond = score >= low if low is not None else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def tier_emoji_of(score: Column) -> Column:
    expr = None
    for _, emoji, low in TIERS:
        cond = score >= low if low is not None else F.lit(True)
        expr = F.when(cond, F.lit(emoji)) if expr is None else expr.when(cond, F.lit(emoji))
    return expr


def score_columns(w: Weights = Weights()) -> dict[str, Column]:
    financial = F.coalesce(F.col("is_financial"), F.lit(False))
    fin_cov = F.least(F.lit(100.0), F.lit(60.0) / F.col("payout_ratio"))
    parts = {
        "score_yield": lin(F.col("ttm_yield"), 2, 7),
        "score_consistency": lin(F.col("consecutive_years").cast("double"), 3, 15),
        "score_coverage": F.when(financial, fin_cov).otherwise(lin(F.col("coverage_ratio"), 0.5, 2)),
        "score_quality": F.coalesce(lin(F.col("roe"), 5, 15), F.lit(50.0)),
        "score_valuation": F.coalesce(lin(F.col("pe"), 30, 10), F.lit(50.0)),
    }
    return parts


def score_stocks(screened: DataFrame, w: Weights = Weights()) -> DataFrame:
    """Passed stocks with sub-scores, weighted score, tier, emoji and risk flags."""
    passed = screened.filter(F.col("outcome") == "passed")
    for name, expr in score_columns(w).items():
        passed = passed.withColumn(name, expr)
    total = (F.col("score_yield") * w.yield_ + F.col("score_consistency") * w.consistency
             + F.col("score_coverage") * w.coverage + F.col("score_quality") * w.quality
             + F.col("score_valuation") * w.valuation)
    flags = F.when(F.coalesce(F.col("dividend_cut_5y"), F.lit(False)),
                   F.array(F.lit(FLAG_DIVIDEND_CUT))).otherwise(F.array().cast("array<string>"))
    return (passed.withColumn("score", total)
            .withColumn("tier", tier_of(F.col("score")))
            .withColumn("tier_emoji", tier_emoji_of(F.col("score")))
            .withColumn("flags", flags))


SCORE_OUTPUT = ["as_of_date", "ticker", "score_yield", "score_consistency", "score_coverage", "score_quality",
                "score_valuation", "score", "tier", "tier_emoji", "flags"]


def latest_date_rows(metrics: DataFrame) -> DataFrame:
    """Rows of the greatest as_of_date (a scalar subquery, no join)."""
    return metrics.filter(F.col("as_of_date") == metrics.select(F.max("as_of_date")).scalar())


def document_order() -> list[Column]:
    return [F.col("score").desc(), F.col("ticker").asc()]


def per_date_summary(screened: DataFrame, scored: DataFrame) -> DataFrame:
    """Per date: counts by outcome, first passed stock in document order, mean yield of passed."""
    counts = screened.groupBy("as_of_date").agg(
        F.count(F.lit(1)).cast("long").alias("universe_size"),
        F.count_if(F.col("outcome") == "passed").cast("long").alias("passed"),
        F.count_if(F.col("outcome") == "near_miss").cast("long").alias("near_miss"),
        F.count_if(F.col("outcome") == "error").cast("long").alias("errors"))
    tops = scored.groupBy("as_of_date").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "ticker", "name", "score")).alias("top"),
        F.avg(F.coalesce(F.col("ttm_yield"), F.lit(0.0))).alias("mean_yield"))
    return (counts.join(tops, "as_of_date", "left")
            .select("as_of_date", "universe_size", "passed", "near_miss", "errors",
                    F.col("top.ticker").alias("top_ticker"), F.col("top.name").alias("top_name"),
                    F.col("top.score").alias("top_score"), "mean_yield"))


def screen_summary(metrics: DataFrame, c: Criteria = Criteria(), w: Weights = Weights()) -> DataFrame:
    latest = latest_date_rows(metrics)
    screened = screen_stocks(latest, c)
    return per_date_summary(screened, score_stocks(screened, w)).select(
        "as_of_date", "universe_size", "passed", "near_miss", "errors", "top_name", "top_score", "mean_yield")


def latest_scored(metrics: DataFrame, c: Criteria = Criteria(), w: Weights = Weights()) -> DataFrame:
    return score_stocks(screen_stocks(latest_date_rows(metrics), c), w)


def sector_facets(scored: DataFrame) -> DataFrame:
    """Distinct sectors in order of their first stock in document order."""
    per = scored.groupBy("sector").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("ticker"))).alias("first"),
        F.count(F.lit(1)).cast("long").alias("n_stocks"))
    # One row per sector: a single ordered window over this small set is cheap.
    return per.select("sector", F.row_number().over(Window.orderBy("first")).alias("position"), "n_stocks")


def search_stocks(scored: DataFrame, sector: str | None = None, tier: str | None = "稳健",
                  text: str | None = " 华 ") -> DataFrame:
    out = scored
    if sector is not None:
        out = out.filter(F.col("sector") == sector)
    if tier is not None:
        out = out.filter(F.col("tier") == tier)
    needle = (text or "").strip().lower()
    if needle:
        out = out.filter(F.lower(F.col("name")).contains(F.lit(needle))
                         | F.lower(F.col("ticker")).contains(F.lit(needle)))
    return out.select("ticker", "name", "sector", "tier", "score")


TEXT_SORT_KEYS = {"name", "ticker", "sector", "tier"}


def sort_stocks(scored: DataFrame, key: str = "score", descending: bool = True) -> DataFrame:
    """Stable sort by ``key`` with NULL last in both directions; rank from 1.

    Numeric keys give ``sort_value``; text keys (names, tickers, sectors,
    tiers) are ordered with the ICU Chinese collation, so Chinese names sort
    by pinyin as a reader expects, and give ``sort_text``. Ranks come from sorted
    slices, so no task sees the whole list.
    """
    text = key in TEXT_SORT_KEYS
    rows = scored.select("ticker", "score", (F.col(key) if text else F.col(key).cast("double")).alias("sorted_by"))
    by = F.collate("sorted_by", "zh") if text else F.col("sorted_by")
    ranked = with_positions(rows, [by.desc_nulls_last() if descending else by.asc_nulls_last(), *document_order()])
    return ranked.select((F.col("position") + 1).cast("int").alias("rank"), "ticker",
                         F.col("sorted_by").alias("sort_text" if text else "sort_value"))


def top_scores(scored: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` stocks in document order (a top-k report)."""
    top = scored.orderBy(*document_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*document_order())).alias("rank"),
                      "ticker", "name", "score", "tier")


def near_misses(screened: DataFrame, k: int = 30) -> DataFrame:
    """The first ``k`` near misses in input order (ticker ascending), reasons joined."""
    nm = screened.filter(F.col("outcome") == "near_miss").orderBy("ticker").limit(k)
    return nm.select(F.row_number().over(Window.orderBy("ticker")).alias("position"), "ticker", "name", "sector",
                     "ttm_yield", "consecutive_years", F.array_join("reasons", REASON_SEPARATOR).alias("reasons_text"))


def yield_coverage_points(scored: DataFrame) -> DataFrame:
    cap = F.col("market_cap_yi")
    r = F.when(cap.isNull() | (cap == 0), F.lit(6.0)).otherwise(
        F.least(F.greatest(F.sqrt(cap) / 7, F.lit(4.0)), F.lit(16.0)))
    return scored.select("ticker", F.col("ttm_yield").alias("x"),
                         F.coalesce(F.col("coverage_ratio"), F.col("payout_ratio")).alias("y"), r.alias("r"))


def score_history(metrics: DataFrame, k: int = 8, c: Criteria = Criteria(), w: Weights = Weights()) -> DataFrame:
    """Score of the latest date's top ``k`` stocks on every screening date (NULL if not passed).

    The screening dates form a small array (one per week); each top ticker is
    expanded over it, then joined to that ticker's scores.
    """
    scored_all = score_stocks(screen_stocks(metrics, c), w)
    dates = metrics.select(F.sort_array(F.collect_set("as_of_date"))).scalar()
    latest = scored_all.filter(F.col("as_of_date") == metrics.select(F.max("as_of_date")).scalar())
    top = latest.orderBy(*document_order()).limit(k).select("ticker")
    grid = top.select("ticker", F.explode(dates).alias("as_of_date")).filter(F.size(dates) >= 2)
    scores = scored_all.join(top, "ticker", "left_semi").select("as_of_date", "ticker", "score")
    return grid.join(scores, ["as_of_date", "ticker"], "left").select("as_of_date", "ticker", "score")


def score_changes(metrics: DataFrame, c: Criteria = Criteria(), w: Weights = Weights()) -> DataFrame:
    """Score and tier on the latest date against the previous screening date."""
    latest_d = metrics.select(F.max("as_of_date")).scalar()
    prev_d = metrics.filter(F.col("as_of_date") < latest_d).select(F.max("as_of_date")).scalar()
    two = metrics.filter((F.col("as_of_date") == latest_d) | (F.col("as_of_date") == prev_d))
    scored = score_stocks(screen_stocks(two, c), w)
    now = scored.filter(F.col("as_of_date") == latest_d).select("ticker", "score", "tier")
    before = scored.filter(F.col("as_of_date") == prev_d).select(
        "ticker", F.col("score").alias("prev_score"), F.col("tier").alias("prev_tier"))
    delta = F.col("score") - F.col("prev_score")
    change = (F.when(F.col("prev_score").isNull(), F.lit("new"))
              .when(F.col("score").isNull(), F.lit("dropped"))
              .when(delta > 0, F.lit("up")).when(delta < 0, F.lit("down")).otherwise(F.lit("same")))
    return (before.join(now, "ticker", "full")
            .select("ticker", "prev_score", "score", delta.alias("delta"), "prev_tier", "tier", change.alias("change")))


def criteria_dict(c: Criteria) -> dict:
    return asdict(c)


def weights_dict(w: Weights) -> dict:
    d = asdict(w)
    d["yield"] = d.pop("yield_")
    return d

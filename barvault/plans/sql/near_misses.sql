-- The first thirty near misses of the latest date in ticker order.
WITH screened AS (
    SELECT *,
        CASE WHEN market_cap_yi IS NULL THEN ['info缺失']
             WHEN len(s1) > 0 THEN s1
             WHEN coalesce(is_financial, false) THEN []::VARCHAR[]
             ELSE list_filter([CASE WHEN fcf_positive_years IS NULL OR fcf_positive_years < 2 THEN 'FCF为正年数不足' END,
                               CASE WHEN coverage_ratio IS NULL OR coverage_ratio < 1.0 THEN '现金流覆盖不足' END],
                              lambda x: x IS NOT NULL) END AS reasons
    FROM (SELECT *, list_filter([
            CASE WHEN ttm_yield IS NULL OR ttm_yield < 3.5 THEN '股息率不足' WHEN ttm_yield > 12 THEN '股息率过高' END,
            CASE WHEN payout_ratio IS NULL OR payout_ratio < 0.1 THEN '派息过低' WHEN payout_ratio > 0.9 THEN '派息过高' END,
            CASE WHEN consecutive_years IS NULL OR consecutive_years < 5 THEN '连续派息年数不足' END,
            CASE WHEN market_cap_yi < 100 THEN '市值不足' END], lambda x: x IS NOT NULL) AS s1
          FROM screen_metrics)
), outcomes AS (
    SELECT *, CASE WHEN market_cap_yi IS NULL THEN 'error' WHEN len(reasons) > 0 THEN 'near_miss' ELSE 'passed' END AS outcome
    FROM screened
), parts AS (
    SELECT *,
        least(greatest((ttm_yield - 2) * 100.0 / 5, 0), 100) AS score_yield,
        least(greatest((consecutive_years - 3) * 100.0 / 12, 0), 100) AS score_consistency,
        CASE WHEN coalesce(is_financial, false) THEN least(100, 60.0 / payout_ratio)
             ELSE least(greatest((coverage_ratio - 0.5) * 100.0 / 1.5, 0), 100) END AS score_coverage,
        coalesce(least(greatest((roe - 5) * 100.0 / 10, 0), 100), 50) AS score_quality,
        coalesce(least(greatest((pe - 30) * 100.0 / -20, 0), 100), 50) AS score_valuation
    FROM outcomes WHERE outcome = 'passed'
), scored AS (
    SELECT *, CASE WHEN score >= 75 THEN '优秀' WHEN score >= 60 THEN '稳健' WHEN score >= 45 THEN '观察' ELSE '关注' END AS tier,
           CASE WHEN score >= 75 THEN '🟢' WHEN score >= 60 THEN '🟡' WHEN score >= 45 THEN '🟠' ELSE '🔴' END AS tier_emoji,
           CASE WHEN coalesce(dividend_cut_5y, false) THEN ['近5年派息削减'] ELSE []::VARCHAR[] END AS flags
    FROM (SELECT *, 0.30 * score_yield + 0.25 * score_consistency + 0.25 * score_coverage + 0.10 * score_quality
                    + 0.10 * score_valuation AS score FROM parts)
), latest AS (SELECT * FROM scored WHERE as_of_date = (SELECT max(as_of_date) FROM screen_metrics))
SELECT row_number() OVER (ORDER BY ticker) AS position, ticker, name, sector, ttm_yield, consecutive_years,
       array_to_string(reasons, '；') AS reasons_text
FROM outcomes WHERE outcome = 'near_miss' AND as_of_date = (SELECT max(as_of_date) FROM screen_metrics)
ORDER BY ticker LIMIT 30

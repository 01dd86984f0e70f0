-- Bar count and volume/turnover sums per raw trade date.
SELECT trade_date, count(*) AS bar_count, sum(vol) AS sum_vol, sum(amount) AS sum_amount
FROM daily_bars GROUP BY trade_date

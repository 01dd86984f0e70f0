-- Open positions with listing name, market identifier and cost value.
WITH rows AS (
    SELECT DISTINCT account_name, upper(trim(ts_code)) AS ts_code, quantity, avg_cost, currency_code,
           CASE WHEN (CASE WHEN contains(trim(as_of_date), '-') THEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(as_of_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(as_of_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(as_of_date), '-', ''), '%Y%m%d') AS DATE) END AS d, received_at, broker, account_type, base_currency, as_of_date, status, source
    FROM broker_positions
), valid AS (SELECT * FROM rows WHERE d IS NOT NULL),
latest AS (SELECT account_name, max(d) AS latest_d FROM valid GROUP BY account_name),
last_row AS (
    SELECT *, row_number() OVER (PARTITION BY account_name, ts_code ORDER BY d DESC, received_at DESC, quantity DESC) AS rn
    FROM valid
), sync AS (
    SELECT r.account_name, r.ts_code,
           CASE WHEN r.d = l.latest_d AND r.quantity > 0 THEN 'OPEN' ELSE 'CLOSED' END AS status,
           r.quantity, r.avg_cost, r.currency_code, r.d AS last_seen
    FROM last_row r JOIN latest l USING (account_name) WHERE r.rn = 1
), names AS (SELECT ts_code, CASE WHEN count(*) = 1 THEN any_value(name) END AS name FROM stock_listings GROUP BY ts_code)
SELECT s.account_name, s.ts_code, n.name,
       CASE WHEN contains(s.ts_code, '.') THEN CASE regexp_extract(s.ts_code, '[^.]*$') WHEN 'SH' THEN 'XSHG'
            WHEN 'SZ' THEN 'XSHE' WHEN 'BJ' THEN 'XBSE' END END AS mic,
       s.quantity, s.avg_cost, s.quantity * s.avg_cost AS cost_value
FROM sync s LEFT JOIN names n USING (ts_code) WHERE s.status = 'OPEN'

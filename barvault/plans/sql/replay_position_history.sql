-- Every position change caused by replaying each account's exports in date order.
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
), held AS (
    SELECT account_name, d, ts_code, quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY account_name, d, ts_code ORDER BY received_at DESC, quantity DESC) AS rn
        FROM valid) WHERE rn = 1
), exports AS (
    SELECT account_name, d, lag(d) OVER (PARTITION BY account_name ORDER BY d) AS prev_d,
           lead(d) OVER (PARTITION BY account_name ORDER BY d) AS next_d
    FROM (SELECT DISTINCT account_name, d FROM held)
), changed AS (
    SELECT h.account_name, h.d AS as_of_date, h.ts_code, h.quantity, coalesce(p.quantity, 0) AS prev_quantity
    FROM held h JOIN exports e USING (account_name, d)
    LEFT JOIN held p ON p.account_name = h.account_name AND p.d = e.prev_d AND p.ts_code = h.ts_code
    WHERE h.quantity IS DISTINCT FROM coalesce(p.quantity, 0)
), dropped AS (
    SELECT h.account_name, e.next_d AS as_of_date, h.ts_code, 0.0 AS quantity, h.quantity AS prev_quantity
    FROM held h JOIN exports e USING (account_name, d)
    WHERE e.next_d IS NOT NULL AND h.quantity <> 0
      AND NOT EXISTS (SELECT 1 FROM held n WHERE n.account_name = h.account_name AND n.d = e.next_d AND n.ts_code = h.ts_code)
)
SELECT *, CASE WHEN quantity > 0 THEN 'OPEN' ELSE 'CLOSED' END AS status FROM (SELECT * FROM changed UNION ALL SELECT * FROM dropped)

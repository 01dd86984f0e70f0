-- Bars of the codes listed in each watchlist file.
WITH codes AS (
    SELECT watchlist_name, line_no, regexp_replace(line, '^[\s\x{00a0}\x{3000}\x{2000}-\x{200a}\x{000b}]+|[\s\x{00a0}\x{3000}\x{2000}-\x{200a}\x{000b}]+$', '', 'g') AS ts_code
    FROM watchlist_lines WHERE NOT starts_with(line, '#')
), wl AS (SELECT * FROM codes WHERE ts_code <> '')
SELECT w.watchlist_name, b.* FROM (SELECT DISTINCT watchlist_name, ts_code FROM wl) w JOIN daily_bars b USING (ts_code)

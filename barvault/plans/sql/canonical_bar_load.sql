-- The last complete, resolvable provider bar per instrument and trade date.
WITH symbols AS (
    SELECT DISTINCT upper(trim(identifier)) AS code, instrument_uid, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_to
    FROM instrument_identifiers WHERE identifier_type = 'EXCHANGE_SYMBOL'
), items AS (
    SELECT *, upper(trim(ts_code)) AS code,
           CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d
    FROM {decode_payloads}
), loaded AS (
    SELECT y.instrument_uid, i.d, i.received_at, i.reply_id, i.item_pos, i.open, i.high, i.low, i.close, i.vol, i.amount
    FROM items i JOIN symbols y ON y.code = i.code AND i.d BETWEEN y.valid_from AND y.valid_to
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND vol IS NOT NULL AND amount IS NOT NULL
      AND (SELECT count(DISTINCT instrument_uid) FROM symbols o WHERE o.code = i.code AND i.d BETWEEN o.valid_from AND o.valid_to) = 1
)
SELECT instrument_uid, d AS trade_date, open, high, low, close, vol AS volume, 'LOTS' AS volume_unit, amount AS turnover,
       'THOUSAND_CNY' AS turnover_unit, 'CNY' AS currency_code, 'RAW' AS adjustment_type, reply_id
FROM loaded
QUALIFY row_number() OVER (PARTITION BY instrument_uid, d ORDER BY received_at DESC, reply_id DESC, item_pos DESC) = 1

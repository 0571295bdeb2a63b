WITH RECURSIVE split_lines AS (
  SELECT file_name, line_no, line,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
      lambda x: CASE WHEN x LIKE '"%' THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?$', 1), '""', '"') ELSE x END) AS fields
  FROM tick_lines
), classified AS (
  SELECT file_name, line_no, fields, fields[1] AS symbol, fields[2] AS sec_type,
    trim(fields[22]) AS pt, fields[24] AS tm, fields[27] AS trading_date, len(fields) AS n FROM split_lines
), typed AS (
  SELECT *, CASE WHEN NOT regexp_full_match(pt, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN pt LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(pt AS DOUBLE) END AS price, TRY_CAST(CASE WHEN regexp_full_match(pt, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN (CASE WHEN pt LIKE '%NaN' THEN 'NaN' ELSE pt END) END AS FLOAT) AS f32,
    CASE WHEN regexp_full_match(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$') THEN
      ((TRY_CAST(regexp_extract(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$', 1) AS BIGINT) * 60 + TRY_CAST(regexp_extract(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$', 2) AS BIGINT)) * 60
        + TRY_CAST(regexp_extract(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$', 3) AS BIGINT)) * 1000 + TRY_CAST(rpad(regexp_extract(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$', 4), 3, '0') AS BIGINT)
    END AS trade_time_ms FROM classified
), reasoned AS (
  SELECT *, CASE WHEN n <> 40 THEN 'field_count' WHEN pt = '' THEN 'price_missing'
    WHEN NOT regexp_full_match(pt, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') OR f32 IS NULL THEN 'price_invalid'
    WHEN f32 = 0 THEN 'price_zero' WHEN trade_time_ms IS NULL THEN 'time_invalid' END AS reason FROM typed
), kept AS (
  SELECT file_name, line_no, symbol, sec_type, price, trade_time_ms, trading_date, fields FROM reasoned WHERE reason IS NULL
), ev AS (
  SELECT *, epoch_ms(try_strptime(trading_date, '%d-%m-%Y')) + trade_time_ms AS event_ms FROM kept
), dated AS (SELECT * FROM ev WHERE event_ms IS NOT NULL),
ranked AS (
  SELECT *, event_ms - (event_ms % 300000) AS window_start_ms,
    row_number() OVER (PARTITION BY symbol, event_ms - (event_ms % 300000) ORDER BY event_ms DESC, file_name, line_no) AS rn,
    max(event_ms) OVER (PARTITION BY symbol, event_ms - (event_ms % 300000)) AS last_record_ms
  FROM dated
), closes AS (
  SELECT symbol, window_start_ms, window_start_ms + 300000 AS window_end_ms, price AS close_price,
    event_ms AS close_trade_time_ms, last_record_ms FROM ranked WHERE rn = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start_ms) AS k FROM closes
), fold AS (
  SELECT symbol, k, window_start_ms, window_end_ms, close_price,
    0.0::DOUBLE * (1 - (2.0::DOUBLE / 39)) + close_price * (2.0::DOUBLE / 39) AS ema_short, 0.0::DOUBLE AS prev_short,
    0.0::DOUBLE * (1 - (2.0::DOUBLE / 101)) + close_price * (2.0::DOUBLE / 101) AS ema_long, 0.0::DOUBLE AS prev_long
  FROM numbered WHERE k = 1
  UNION ALL
  SELECT n.symbol, n.k, n.window_start_ms, n.window_end_ms, n.close_price,
    p.ema_short * (1 - (2.0::DOUBLE / 39)) + n.close_price * (2.0::DOUBLE / 39), p.ema_short,
    p.ema_long * (1 - (2.0::DOUBLE / 101)) + n.close_price * (2.0::DOUBLE / 101), p.ema_long
  FROM fold p JOIN numbered n ON n.symbol = p.symbol AND n.k = p.k + 1
)
SELECT symbol, window_start_ms, window_end_ms, close_price, ema_short, prev_short, ema_long, prev_long,
  CASE WHEN NOT isnan(prev_short) AND NOT isnan(prev_long) AND NOT isnan(ema_short) AND NOT isnan(ema_long) AND prev_short <= prev_long AND ema_short > ema_long THEN 'BUY'
       WHEN NOT isnan(prev_short) AND NOT isnan(prev_long) AND NOT isnan(ema_short) AND NOT isnan(ema_long) AND prev_short >= prev_long AND ema_short < ema_long THEN 'SELL' END AS advisory
FROM fold

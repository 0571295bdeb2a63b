WITH RECURSIVE ticks_raw AS (
  SELECT DISTINCT ON (log_shard, log_offset) * FROM tick_records ORDER BY log_shard, log_offset
), ticks_split AS (
  SELECT *, string_split(regexp_replace(payload, ',+$', ''), ',') AS f FROM ticks_raw
), ticks_typed AS (
  SELECT *, trim(f[3]) AS pt, CASE WHEN regexp_full_match(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS BIGINT) END AS tt FROM ticks_split
), ticks_dec AS (
  SELECT log_shard, log_offset, record_ts, received_ts, symbol_key AS symbol,
    coalesce(payload IS NOT NULL AND len(f) >= 4 AND regexp_full_match(pt, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') AND tt IS NOT NULL, false) AS valid,
    f, pt, tt FROM ticks_typed
), decoded AS (
  SELECT log_shard, log_offset, record_ts, received_ts, symbol,
    CASE WHEN valid THEN f[2] END AS sec_type,
    CASE WHEN valid THEN (CASE WHEN NOT regexp_full_match(pt, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN pt LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(pt AS DOUBLE) END) END AS price,
    CASE WHEN valid THEN tt END AS trade_time_ms,
    CASE WHEN valid AND len(f) >= 5 THEN f[5] END AS trading_date,
    valid FROM ticks_dec
), good AS (
  SELECT *, epoch_us(record_ts) // 1000 AS record_ms FROM decoded WHERE valid AND symbol IS NOT NULL
), ranked AS (
  SELECT *, record_ms - (record_ms % 300000) AS window_start_ms,
    row_number() OVER (PARTITION BY symbol, record_ms - (record_ms % 300000) ORDER BY trade_time_ms DESC, log_shard, log_offset) AS rn,
    max(record_ms) OVER (PARTITION BY symbol, record_ms - (record_ms % 300000)) AS last_record_ms
  FROM good
), closes AS (
  SELECT symbol, window_start_ms, window_start_ms + 300000 AS window_end_ms, price AS close_price,
    trade_time_ms AS close_trade_time_ms, last_record_ms FROM ranked WHERE rn = 1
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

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
), pts AS (SELECT symbol AS symbol_key, trade_time_ms, price AS value, log_shard, log_offset FROM good), mins AS (
  SELECT symbol_key AS k, trade_time_ms - (trade_time_ms % 60000) AS minute_ms, value, trade_time_ms, log_shard, log_offset FROM pts
), span AS (SELECT k, min(minute_ms) AS lo, max(minute_ms) AS hi FROM mins GROUP BY k),
grid AS (SELECT k, unnest(generate_series(lo, hi, 60000)) AS minute_ms FROM span),
lastv AS (
  SELECT k, minute_ms, value FROM (
    SELECT *, row_number() OVER (PARTITION BY k, minute_ms ORDER BY trade_time_ms DESC, log_shard DESC, log_offset DESC) AS rn
    FROM mins WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1
), dense AS (
  SELECT g.k, g.minute_ms, l.value, row_number() OVER (PARTITION BY g.k ORDER BY g.minute_ms) AS n
  FROM grid g LEFT JOIN lastv l ON l.k = g.k AND l.minute_ms = g.minute_ms
), fold AS (
  SELECT k, n, minute_ms, value, coalesce(value, 0.0::DOUBLE) AS ema_short, coalesce(value, 0.0::DOUBLE) AS ema_long FROM dense WHERE n = 1
  UNION ALL
  SELECT d.k, d.n, d.minute_ms, d.value,
    CASE WHEN d.value IS NULL THEN 0.0::DOUBLE WHEN p.ema_short = 0.0 THEN d.value ELSE 0.051282051::DOUBLE * d.value + (1 - 0.051282051::DOUBLE) * p.ema_short END,
    CASE WHEN d.value IS NULL THEN 0.0::DOUBLE WHEN p.ema_short = 0.0 THEN d.value ELSE 0.01980198::DOUBLE * d.value + (1 - 0.01980198::DOUBLE) * p.ema_long END
  FROM fold p JOIN dense d ON d.k = p.k AND d.n = p.n + 1
), flagged AS (
  SELECT *, lag(ema_short) OVER w AS ps, lag(ema_long) OVER w AS pl FROM fold WINDOW w AS (PARTITION BY k ORDER BY n)
)
SELECT k AS symbol, minute_ms, value, ema_short, ema_long,
  coalesce(ema_short > ema_long AND ps <= pl AND NOT isnan(ema_short) AND NOT isnan(ema_long) AND NOT isnan(ps) AND NOT isnan(pl), false) AS bullish,
  coalesce(ema_short < ema_long AND ps >= pl AND NOT isnan(ema_short) AND NOT isnan(ema_long) AND NOT isnan(ps) AND NOT isnan(pl), false) AS bearish
FROM flagged

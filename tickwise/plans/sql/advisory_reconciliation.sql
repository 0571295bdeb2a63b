WITH ema_raw AS (
  SELECT DISTINCT ON (log_shard, log_offset) * FROM ema_records ORDER BY log_shard, log_offset
), ema_split AS (
  SELECT *, string_split(payload, ',') AS f FROM ema_raw
), ema_dec AS (
  SELECT log_shard, log_offset, symbol_key AS symbol, payload, record_ts, received_ts, f,
    coalesce(payload IS NOT NULL AND len(f) = 7
      AND regexp_full_match(f[1], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') AND regexp_full_match(f[2], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$')
      AND regexp_full_match(f[3], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') AND regexp_full_match(f[4], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$')
      AND (CASE WHEN regexp_full_match(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[6], '^[+-]?[0-9]+$') THEN TRY_CAST(f[6] AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS BIGINT) END) IS NOT NULL, false) AS valid
  FROM ema_split
), ema_all AS (
  SELECT log_shard, log_offset, symbol, payload, record_ts, received_ts,
    CASE WHEN valid THEN CASE WHEN NOT regexp_full_match(f[1], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN f[1] LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(f[1] AS DOUBLE) END END AS ema_short,
    CASE WHEN valid THEN CASE WHEN NOT regexp_full_match(f[2], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN f[2] LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(f[2] AS DOUBLE) END END AS prev_short,
    CASE WHEN valid THEN CASE WHEN NOT regexp_full_match(f[3], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN f[3] LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(f[3] AS DOUBLE) END END AS ema_long,
    CASE WHEN valid THEN CASE WHEN NOT regexp_full_match(f[4], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN f[4] LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(f[4] AS DOUBLE) END END AS prev_long,
    CASE WHEN valid THEN CASE WHEN regexp_full_match(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS BIGINT) END END AS updated_ms,
    CASE WHEN valid THEN CASE WHEN regexp_full_match(f[6], '^[+-]?[0-9]+$') THEN TRY_CAST(f[6] AS BIGINT) END END AS window_start_ms,
    CASE WHEN valid THEN CASE WHEN regexp_full_match(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS BIGINT) END END AS window_end_ms,
    valid FROM ema_dec
), ema_ok AS (SELECT * FROM ema_all WHERE valid), e AS (SELECT log_shard, log_offset, symbol, window_start_ms, window_end_ms, CASE WHEN NOT isnan(prev_short) AND NOT isnan(prev_long) AND NOT isnan(ema_short) AND NOT isnan(ema_long) AND prev_short <= prev_long AND ema_short > ema_long THEN 'BUY'
       WHEN NOT isnan(prev_short) AND NOT isnan(prev_long) AND NOT isnan(ema_short) AND NOT isnan(ema_long) AND prev_short >= prev_long AND ema_short < ema_long THEN 'SELL' END AS advisory FROM ema_ok),
x AS (SELECT * FROM e WHERE advisory IS NOT NULL),
o AS (SELECT DISTINCT ON (log_shard, log_offset) log_shard, log_offset, symbol_key AS symbol, payload AS advisory, epoch_us(record_ts)//1000 AS t FROM signal_records WHERE payload IS NOT NULL ORDER BY log_shard, log_offset)
SELECT 'ema' AS source, x.log_shard, x.log_offset, x.symbol, x.advisory, x.window_end_ms,
  CASE WHEN EXISTS (SELECT 1 FROM o WHERE o.symbol = x.symbol AND o.advisory = x.advisory AND o.t >= x.window_start_ms AND o.t < x.window_end_ms) THEN 'matched' ELSE 'missing' END AS status FROM x
UNION ALL
SELECT 'advisory', o.log_shard, o.log_offset, o.symbol, o.advisory, NULL::BIGINT, 'unexpected' FROM o
WHERE NOT EXISTS (SELECT 1 FROM x WHERE o.symbol = x.symbol AND o.advisory = x.advisory AND o.t >= x.window_start_ms AND o.t < x.window_end_ms)

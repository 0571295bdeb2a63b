WITH r AS (SELECT DISTINCT ON (log_shard, log_offset) * FROM ema_records ORDER BY log_shard, log_offset),
s AS (SELECT *, string_split(payload, ',') AS f FROM r),
t AS (SELECT *, CASE WHEN regexp_full_match(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS BIGINT) END AS u, CASE WHEN regexp_full_match(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS BIGINT) END AS we FROM s WHERE payload IS NOT NULL AND len(f) >= 7),
v AS (SELECT *, strftime(make_timestamp(u * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN u % 1000 <> 0 THEN '.' || lpad((u % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' AS iso,
  u - we AS calc, epoch_us(received_ts)//1000 - u AS arrival FROM t WHERE u IS NOT NULL AND we IS NOT NULL)
SELECT log_shard, log_offset, symbol_key AS symbol, u AS updated_ms, calc AS calc_latency_ms, arrival AS arrival_latency_ms, iso AS updated_iso,
  calc::VARCHAR || ',' || arrival::VARCHAR || ',' || coalesce(symbol_key, '') || ',' || payload || ',' || iso AS line FROM v

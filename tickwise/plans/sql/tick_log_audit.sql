WITH ticks_raw AS (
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
), sent AS (
  SELECT d.log_shard, d.log_offset, d.valid,
    r.symbol_key IS NOT NULL AND r.payload IS NOT NULL
      AND row_number() OVER (PARTITION BY r.log_shard, r.symbol_key, r.payload ORDER BY r.log_offset) > 1 AS again,
    d.log_offset - lag(d.log_offset) OVER (PARTITION BY d.log_shard ORDER BY d.log_offset) - 1 AS gap
  FROM decoded d JOIN ticks_raw r ON r.log_shard = d.log_shard AND r.log_offset = d.log_offset
), landed AS (SELECT log_shard, count(*) AS n FROM tick_records GROUP BY log_shard)
SELECT s.log_shard, any_value(l.n) AS landed_rows, count(*) AS records, min(s.log_offset) AS first_offset,
  max(s.log_offset) AS last_offset, coalesce(sum(s.gap), 0)::BIGINT AS missing_offsets,
  count(*) FILTER (NOT s.valid) AS undecodable, count(*) FILTER (s.again) AS resends
FROM sent s JOIN landed l ON l.log_shard = s.log_shard GROUP BY s.log_shard

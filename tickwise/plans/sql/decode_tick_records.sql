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
), good AS (
  SELECT *, epoch_us(record_ts) // 1000 AS record_ms FROM decoded WHERE valid AND symbol IS NOT NULL
)
SELECT log_shard, log_offset, record_ts, symbol, sec_type, price, trade_time_ms, trading_date, valid FROM decoded

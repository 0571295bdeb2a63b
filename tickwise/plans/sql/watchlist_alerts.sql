WITH watched AS (
  SELECT DISTINCT viewer, trim(symbol) AS symbol FROM watch_entries WHERE checked AND symbol IS NOT NULL
), a AS (SELECT DISTINCT ON (log_shard, log_offset) * FROM advisory_records WHERE payload IS NOT NULL ORDER BY log_shard, log_offset)
SELECT w.viewer, w.symbol, a.payload AS advisory, epoch_us(a.record_ts)//1000 AS alert_ms, a.log_shard, a.log_offset FROM a JOIN watched w ON w.symbol = a.symbol_key

WITH a AS (SELECT DISTINCT ON (log_shard, log_offset) * FROM advisory_records WHERE payload IN ('BUY', 'SELL') AND symbol_key IS NOT NULL ORDER BY log_shard, log_offset)
SELECT symbol_key AS symbol, CAST(timezone('UTC', record_ts) AS DATE) AS trade_date, count(*) FILTER (WHERE payload = 'BUY') AS buys, count(*) FILTER (WHERE payload = 'SELL') AS sells FROM a GROUP BY 1, 2

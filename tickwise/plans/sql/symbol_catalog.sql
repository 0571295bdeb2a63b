WITH f AS (SELECT symbol_key AS symbol, min(record_ts) AS first_seen_ts FROM ema_records WHERE symbol_key IS NOT NULL GROUP BY 1)
SELECT symbol, first_seen_ts, (row_number() OVER (ORDER BY first_seen_ts, symbol))::INTEGER AS first_seen_rank FROM f

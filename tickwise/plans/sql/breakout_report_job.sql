WITH RECURSIVE pts AS (SELECT * FROM price_points), mins AS (
  SELECT series_key AS k, ts_ms - (ts_ms % 60000) AS minute_ms, value, ts_ms, point_id FROM pts
), span AS (SELECT k, min(minute_ms) AS lo, max(minute_ms) AS hi FROM mins GROUP BY k),
grid AS (SELECT k, unnest(generate_series(lo, hi, 60000)) AS minute_ms FROM span),
lastv AS (
  SELECT k, minute_ms, value FROM (
    SELECT *, row_number() OVER (PARTITION BY k, minute_ms ORDER BY ts_ms DESC, point_id DESC) AS rn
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
SELECT k AS series_key, minute_ms, value, ema_short, ema_long,
  coalesce(ema_short > ema_long AND ps <= pl AND NOT isnan(ema_short) AND NOT isnan(ema_long) AND NOT isnan(ps) AND NOT isnan(pl), false) AS bullish,
  coalesce(ema_short < ema_long AND ps >= pl AND NOT isnan(ema_short) AND NOT isnan(ema_long) AND NOT isnan(ps) AND NOT isnan(pl), false) AS bearish
FROM flagged

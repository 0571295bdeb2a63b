WITH h AS (SELECT file_name, line AS header FROM latency_lines WHERE line_no = 1),
b AS (SELECT l.file_name, l.line_no, l.line, h.header, string_split(l.line, ',') AS f FROM latency_lines l LEFT JOIN h ON h.file_name = l.file_name WHERE l.line_no > 1),
k AS (SELECT *, CASE WHEN line = header THEN 'header' WHEN line = '' THEN 'blank'
  WHEN len(f) = 11 AND (CASE WHEN regexp_full_match(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[8], '^[+-]?[0-9]+$') THEN TRY_CAST(f[8] AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[9], '^[+-]?[0-9]+$') THEN TRY_CAST(f[9] AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[10], '^[+-]?[0-9]+$') THEN TRY_CAST(f[10] AS BIGINT) END) IS NOT NULL
    AND regexp_full_match(f[4], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') AND regexp_full_match(f[5], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') AND regexp_full_match(f[6], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') AND regexp_full_match(f[7], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN 'data' ELSE 'bad' END AS kind FROM b)
SELECT file_name, line_no, kind,
  CASE WHEN kind = 'data' THEN CASE WHEN regexp_full_match(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END END AS calc_latency_ms, CASE WHEN kind = 'data' THEN CASE WHEN regexp_full_match(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END END AS arrival_latency_ms,
  CASE WHEN kind = 'data' THEN f[3] END AS symbol,
  CASE WHEN kind = 'data' THEN CASE WHEN NOT regexp_full_match(f[4], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN f[4] LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(f[4] AS DOUBLE) END END AS ema_short, CASE WHEN kind = 'data' THEN CASE WHEN NOT regexp_full_match(f[5], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN f[5] LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(f[5] AS DOUBLE) END END AS prev_short,
  CASE WHEN kind = 'data' THEN CASE WHEN NOT regexp_full_match(f[6], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN f[6] LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(f[6] AS DOUBLE) END END AS ema_long, CASE WHEN kind = 'data' THEN CASE WHEN NOT regexp_full_match(f[7], '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN f[7] LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(f[7] AS DOUBLE) END END AS prev_long,
  CASE WHEN kind = 'data' THEN CASE WHEN regexp_full_match(f[8], '^[+-]?[0-9]+$') THEN TRY_CAST(f[8] AS BIGINT) END END AS updated_ms, CASE WHEN kind = 'data' THEN CASE WHEN regexp_full_match(f[9], '^[+-]?[0-9]+$') THEN TRY_CAST(f[9] AS BIGINT) END END AS window_start_ms,
  CASE WHEN kind = 'data' THEN CASE WHEN regexp_full_match(f[10], '^[+-]?[0-9]+$') THEN TRY_CAST(f[10] AS BIGINT) END END AS window_end_ms, CASE WHEN kind = 'data' THEN f[11] END AS updated_iso FROM k

WITH lat AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM latency_lines
), lat_data AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match(trim(f[1]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS calc,
    CASE WHEN regexp_full_match(trim(f[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS arrival
  FROM lat WHERE line_no > 1
), lat_flag AS (
  SELECT *, calc IS NOT NULL AND arrival IS NOT NULL AS good,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k FROM lat_data
), per_file AS (
  SELECT f.file_name, count(d.line_no) AS data_lines, coalesce(sum(CASE WHEN NOT d.good THEN 1 ELSE 0 END), 0) AS bad_rows,
    sum(CASE WHEN d.k > 1 THEN d.calc END) AS calc_sum, sum(CASE WHEN d.k > 1 THEN d.arrival END) AS arrival_sum
  FROM (SELECT DISTINCT file_name FROM latency_lines) f LEFT JOIN lat_flag d ON d.file_name = f.file_name
  GROUP BY f.file_name
), report AS (
  SELECT file_name, TRY_CAST(regexp_extract(file_name, 'latency_([0-9]+)', 1) AS INTEGER) AS speed,
    greatest(data_lines - 1, 0) AS rows_used, bad_rows, calc_sum, arrival_sum FROM per_file
)
SELECT speed, count(*)::BIGINT AS files, count(*) FILTER (WHERE bad_rows > 0)::BIGINT AS failed_files,
  coalesce(sum(rows_used) FILTER (WHERE bad_rows = 0), 0)::BIGINT AS rows,
  CASE WHEN coalesce(sum(rows_used) FILTER (WHERE bad_rows = 0), 0) > 0 THEN sum(calc_sum) FILTER (WHERE bad_rows = 0 AND rows_used > 0) / sum(rows_used) FILTER (WHERE bad_rows = 0) END AS calc_mean,
  CASE WHEN coalesce(sum(rows_used) FILTER (WHERE bad_rows = 0), 0) > 0 THEN sum(arrival_sum) FILTER (WHERE bad_rows = 0 AND rows_used > 0) / sum(rows_used) FILTER (WHERE bad_rows = 0) END AS arrival_mean
FROM report GROUP BY speed

WITH ids AS (
  SELECT regexp_extract(',' || line, '^,("(?:[^"]|"")*"?|[^,]*)', 1) AS raw FROM tick_lines WHERE line_no > 1 AND line <> ''
), u AS (
  SELECT CASE WHEN raw LIKE '"%' THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"?$', 1), '""', '"') ELSE raw END AS id FROM ids
), c AS (SELECT id, count(*) AS count FROM u WHERE id <> '' GROUP BY id)
SELECT id, count, count / (SELECT sum(count) FROM c)::DOUBLE * 100.0 AS percentage,
  (row_number() OVER (ORDER BY count DESC, id COLLATE "binary"))::INTEGER AS rank FROM c

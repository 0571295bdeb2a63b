WITH split_lines AS (
  SELECT file_name, line_no, line,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
      lambda x: CASE WHEN x LIKE '"%' THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?$', 1), '""', '"') ELSE x END) AS fields
  FROM tick_lines
), classified AS (
  SELECT file_name, line_no, fields, fields[1] AS symbol, fields[2] AS sec_type,
    trim(fields[22]) AS pt, fields[24] AS tm, fields[27] AS trading_date, len(fields) AS n FROM split_lines
), typed AS (
  SELECT *, CASE WHEN NOT regexp_full_match(pt, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN NULL WHEN pt LIKE '%NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(pt AS DOUBLE) END AS price, TRY_CAST(CASE WHEN regexp_full_match(pt, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN (CASE WHEN pt LIKE '%NaN' THEN 'NaN' ELSE pt END) END AS FLOAT) AS f32,
    CASE WHEN regexp_full_match(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$') THEN
      ((TRY_CAST(regexp_extract(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$', 1) AS BIGINT) * 60 + TRY_CAST(regexp_extract(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$', 2) AS BIGINT)) * 60
        + TRY_CAST(regexp_extract(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$', 3) AS BIGINT)) * 1000 + TRY_CAST(rpad(regexp_extract(tm, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})$', 4), 3, '0') AS BIGINT)
    END AS trade_time_ms FROM classified
), reasoned AS (
  SELECT *, CASE WHEN n <> 40 THEN 'field_count' WHEN pt = '' THEN 'price_missing'
    WHEN NOT regexp_full_match(pt, '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') OR f32 IS NULL THEN 'price_invalid'
    WHEN f32 = 0 THEN 'price_zero' WHEN trade_time_ms IS NULL THEN 'time_invalid' END AS reason FROM typed
), kept AS (
  SELECT file_name, line_no, symbol, sec_type, price, trade_time_ms, trading_date, fields FROM reasoned WHERE reason IS NULL
)
SELECT file_name, line_no, symbol, sec_type, price, trade_time_ms, trading_date FROM kept

WITH r AS (SELECT DISTINCT log_shard, log_offset, symbol_key FROM tick_records WHERE symbol_key IS NOT NULL),
c AS (SELECT symbol_key AS symbol, count(*) AS records FROM r GROUP BY 1)
SELECT symbol, records, records / (SELECT sum(records) FROM c)::DOUBLE * 100.0 AS percentage FROM c

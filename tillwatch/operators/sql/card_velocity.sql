SELECT row_id, card_id,
       count(*) OVER last_hour AS uses_1h,
       count(*) OVER last_day AS uses_24h,
       coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0) OVER last_day, 0) AS spend_24h,
       count(DISTINCT pos_id) OVER last_day AS terminals_24h,
       txn_s - max(txn_s) OVER earlier AS since_previous_s
FROM (SELECT *, CAST(epoch(txn_ts) AS BIGINT) AS txn_s FROM ({{timed_ledger}}))
WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL
WINDOW last_hour AS (PARTITION BY card_id ORDER BY txn_s RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
       last_day AS (PARTITION BY card_id ORDER BY txn_s RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY card_id ORDER BY txn_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

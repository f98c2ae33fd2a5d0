SELECT row_id, CAST(txn_ts AS DATE) AS txn_date, status, card_id, count(*) OVER stratum AS stratum_rows,
       stratum_rows / least(stratum_rows, 10) AS weight
FROM ({{timed_ledger}})
WHERE status IN ('GENUINE', 'FRAUD') AND txn_ts IS NOT NULL
WINDOW stratum AS (PARTITION BY CAST(txn_ts AS DATE), status)
QUALIFY row_number() OVER (stratum ORDER BY sha256('review:' || row_id), row_id) <= 10

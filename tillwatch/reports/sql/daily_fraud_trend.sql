WITH days AS MATERIALIZED (
    SELECT state_name, CAST(txn_ts AS DATE) AS txn_date, count(*) AS txn_rows,
           count(*) FILTER (status = 'FRAUD') AS fraud_rows
    FROM ({{timed_ledger}}) JOIN ({{known_postcodes}}) USING (postcode)
    WHERE status IN ('GENUINE', 'FRAUD') AND txn_ts IS NOT NULL AND state_name IS NOT NULL
    GROUP BY ALL)
SELECT d.state_name, d.txn_date, d.txn_rows, d.fraud_rows,
       sum(e.fraud_rows) FILTER (back <= 6) / sum(e.txn_rows) FILTER (back <= 6) AS rate_7d,
       avg(coalesce(e.fraud_rows, 0)) FILTER (back > 0)
           + 3 * stddev_pop(coalesce(e.fraud_rows, 0)) FILTER (back > 0) AS fraud_limit,
       d.fraud_rows - fraud_limit > 1e-6 AS spike
FROM (SELECT *, CAST(unnest(range(11)) AS INTEGER) AS back FROM days) d
LEFT JOIN days e ON e.state_name = d.state_name AND e.txn_date = d.txn_date - back
GROUP BY d.state_name, d.txn_date, d.txn_rows, d.fraud_rows

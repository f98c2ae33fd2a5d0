SELECT CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(state_name) = 0 THEN 'state'
            WHEN grouping(txn_month) = 0 THEN 'month' ELSE 'total' END AS grain,
       txn_month, state_name, city, count(*) AS txn_rows, count(*) FILTER (status = 'FRAUD') AS fraud_rows,
       fraud_rows / txn_rows AS fraud_rate, count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards,
       coalesce(sum(amount) FILTER (status = 'FRAUD' AND isfinite(amount)), 0) AS fraud_amount
FROM (SELECT *, strftime(txn_ts, '%Y-%m') AS txn_month FROM ({{timed_ledger}}))
LEFT JOIN ({{known_postcodes}}) USING (postcode)
WHERE status IN ('GENUINE', 'FRAUD') AND txn_ts IS NOT NULL
GROUP BY ROLLUP (txn_month, state_name, city)
HAVING txn_rows > 0

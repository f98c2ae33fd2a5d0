SELECT date_trunc('hour', txn_ts) AS hour_start, state_name,
       count(*) FILTER (status = 'GENUINE') AS genuine,
       count(*) FILTER (status = 'FRAUD') AS fraud,
       count(*) FILTER (status = 'UNSCORED') AS unscored,
       coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS declined_amount,
       fraud / nullif(fraud + genuine, 0) AS fraud_rate
FROM ({{standard_verdicts}}) LEFT JOIN ({{known_postcodes}}) USING (postcode)
WHERE txn_ts IS NOT NULL
GROUP BY hour_start, state_name

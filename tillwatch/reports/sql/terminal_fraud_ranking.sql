WITH terminals AS (
    SELECT state_name, pos_id, count(*) AS txn_rows, count(*) FILTER (status = 'FRAUD') AS fraud_rows,
           count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards
    FROM card_transactions JOIN ({{known_postcodes}}) USING (postcode)
    WHERE status IN ('GENUINE', 'FRAUD') AND pos_id IS NOT NULL AND state_name IS NOT NULL
    GROUP BY ALL)
SELECT state_name,
       CAST(row_number() OVER (PARTITION BY state_name ORDER BY fraud_cards DESC, fraud_rows DESC, pos_id) AS INTEGER)
           AS rank_no,
       pos_id, txn_rows, fraud_rows, fraud_cards, fraud_rows / txn_rows AS fraud_rate
FROM terminals
WHERE fraud_rows > 0
QUALIFY rank_no <= 20

SELECT card_id,
       CAST(row_number() OVER (PARTITION BY card_id ORDER BY txn_ts DESC NULLS LAST, row_id DESC) AS INTEGER)
           AS recency,
       row_id, amount, postcode, transaction_dt, txn_ts, status
FROM ({{timed_ledger}})
WHERE card_id IS NOT NULL AND status = 'GENUINE'
QUALIFY recency <= 10

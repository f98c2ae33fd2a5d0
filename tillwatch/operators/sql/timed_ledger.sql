-- The ledger with each row's valid time.
WITH time_texts AS (SELECT transaction_dt AS text FROM card_transactions)
SELECT card_transactions.*, valid_time AS txn_ts
FROM card_transactions LEFT JOIN ({{valid_times}}) ON transaction_dt = text

-- The stored lookup with each position's valid time.
WITH time_texts AS (SELECT transaction_dt AS text FROM card_lookup)
SELECT card_lookup.*, valid_time AS txn_ts
FROM card_lookup LEFT JOIN ({{valid_times}}) ON transaction_dt = text

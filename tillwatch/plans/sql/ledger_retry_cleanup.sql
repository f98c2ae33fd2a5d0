SELECT row_id, card_id, member_id, amount, postcode, pos_id, transaction_dt, status, count(*) OVER same AS copies
FROM ({{timed_ledger}})
WINDOW same AS (PARTITION BY card_id, member_id, amount, postcode, pos_id, txn_ts,
                             CASE WHEN card_id IS NULL OR txn_ts IS NULL THEN row_id END)
QUALIFY row_id = coalesce(min(row_id) FILTER (status = 'GENUINE') OVER same, min(row_id) OVER same)

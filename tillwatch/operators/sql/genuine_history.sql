SELECT row_id, card_id, amount, postcode, txn_ts, status FROM ({{timed_ledger}}) WHERE status = 'GENUINE'

SELECT row_id, card_id, txn_ts, card_id || '_' || strftime(txn_ts, '%Y%m%d%H%M%S') AS row_key FROM ({{timed_ledger}})

SELECT card_id, postcode, transaction_dt, txn_ts FROM ({{last_n_genuine}}) WHERE recency = 1

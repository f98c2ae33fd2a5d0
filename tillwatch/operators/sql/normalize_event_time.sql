SELECT row_id, transaction_dt, txn_ts,
       CASE WHEN transaction_dt IS NULL THEN 'missing'
            WHEN transaction_dt = strftime(txn_ts, '%Y-%m-%d %H:%M:%S') THEN 'year_first'
            WHEN transaction_dt = strftime(txn_ts, '%d-%m-%Y %H:%M:%S') THEN 'day_first'
            ELSE 'invalid' END AS time_format
FROM ({{timed_ledger}})

SELECT row_id,
       CASE WHEN txn_ts < TIMESTAMP '2024-03-01' AND row_id NOT IN (SELECT row_id FROM ({{last_n_genuine}}))
            THEN 'archive' ELSE 'live' END AS tier,
       card_id, amount, txn_ts, status
FROM ({{timed_ledger}})

SELECT seq, card_id, txn_ts, last_ts, date_diff('second', txn_ts, last_ts) AS behind_s, last_seq,
       NOT low_score AND NOT over_ucl AS only_cause
FROM ({{standard_verdicts}})
WHERE txn_ts <= last_ts

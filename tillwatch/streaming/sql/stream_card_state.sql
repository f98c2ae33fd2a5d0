WITH moved AS (
    SELECT * FROM ({{standard_verdicts}}) WHERE status = 'GENUINE'
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY seq DESC) = 1)
SELECT card_id, l.ucl, coalesce(moved.postcode, l.postcode) AS postcode, coalesce(moved.txn_ts, l.txn_ts) AS txn_ts,
       l.score, moved.seq AS last_seq
FROM ({{timed_lookup}}) l LEFT JOIN moved USING (card_id)

-- Profiles from the ledger together with the enclosing statement's table of verdicts, `appended`.
WITH combined AS (
    SELECT card_id, amount, postcode, txn_ts, status, row_id, NULL::BIGINT AS seq FROM ({{timed_ledger}})
    UNION ALL
    SELECT card_id, amount, postcode, txn_ts, status, NULL, seq FROM appended),
newest AS (
    SELECT *, CASE WHEN isfinite(amount) THEN amount END AS used,
           row_number() OVER (PARTITION BY card_id ORDER BY txn_ts DESC NULLS LAST, seq DESC NULLS LAST, row_id DESC)
               AS recency
    FROM combined WHERE status = 'GENUINE' QUALIFY recency <= 10)
SELECT card_id, avg(used) + 3 * stddev_pop(used) AS ucl, max(postcode) FILTER (recency = 1) AS postcode,
       max(txn_ts) FILTER (recency = 1) AS txn_ts, score, CAST(count(seq) AS INTEGER) AS streamed_rows
FROM newest JOIN ({{lowest_card_scores}}) USING (card_id)
GROUP BY card_id, score

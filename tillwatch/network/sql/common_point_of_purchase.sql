WITH uses AS (
    SELECT *, date_diff('second', txn_ts, min(txn_ts) FILTER (status = 'FRAUD') OVER (PARTITION BY card_id))
                  BETWEEN 1 AND 1209600 AS suspect
    FROM ({{timed_ledger}}) WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL)
SELECT pos_id, count(DISTINCT card_id) AS cards, count(DISTINCT card_id) FILTER (suspect) AS victim_cards,
       victim_cards / cards AS victim_share,
       min(txn_ts) FILTER (suspect) AS first_suspect_ts, max(txn_ts) FILTER (suspect) AS last_suspect_ts
FROM uses
WHERE status = 'GENUINE' AND pos_id IS NOT NULL
GROUP BY pos_id
HAVING victim_cards >= 3

WITH gaps AS (
    SELECT *, date_diff('second', lag(txn_ts) OVER (PARTITION BY card_id ORDER BY txn_ts, seq), txn_ts) AS silence_s
    FROM ({{parse_transactions}}) WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (silence_s > 1800) OVER (PARTITION BY card_id ORDER BY txn_ts, seq) AS session_no
    FROM gaps)
SELECT card_id, min(txn_ts) AS session_start, max(txn_ts) AS session_end, count(*) AS messages,
       count(DISTINCT pos_id) AS terminals, coalesce(sum(amount) FILTER (amount > 0), 0) AS spend
FROM numbered
GROUP BY card_id, session_no

-- Every dated row of a card, with the amounts of its twenty newest genuine rows of earlier time, newest first.
WITH uses AS MATERIALIZED (SELECT * FROM ({{timed_ledger}}) WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL),
genuine AS (
    SELECT card_id, amount, row_number() OVER (PARTITION BY card_id ORDER BY txn_ts, row_id) AS place
    FROM uses WHERE status = 'GENUINE'),
counted AS (
    SELECT row_id, card_id, count(*) FILTER (status = 'GENUINE') OVER (
        PARTITION BY card_id ORDER BY epoch(txn_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM uses),
histories AS (
    SELECT row_id, list(amount ORDER BY place DESC) AS amounts
    FROM (SELECT row_id, card_id, earlier - unnest(range(20)) AS place FROM counted) JOIN genuine USING (card_id, place)
    GROUP BY row_id)
SELECT uses.*, coalesce(amounts, []) AS earlier_amounts FROM uses LEFT JOIN histories USING (row_id)

-- Every located row of a card beside the nearest genuine one before it.
WITH located AS MATERIALIZED (
    SELECT *, lag(CASE WHEN status = 'GENUINE' THEN row_id END IGNORE NULLS)
                  OVER (PARTITION BY card_id ORDER BY txn_ts, row_id) AS previous_row_id
    FROM ({{timed_ledger}}) JOIN ({{known_postcodes}}) USING (postcode)
    WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL)
SELECT here.row_id, here.card_id, here.status, here.previous_row_id,
       date_diff('second', there.txn_ts, here.txn_ts) AS elapsed_s, {{great_circle_km}} AS distance_km
FROM located here JOIN located there ON there.row_id = here.previous_row_id

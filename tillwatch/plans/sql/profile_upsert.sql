WITH rebuilt AS ({{card_profile}})
SELECT *, CASE WHEN card_id IN (SELECT card_id FROM card_lookup) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM rebuilt
UNION ALL
SELECT card_id, ucl, postcode, txn_ts, score, 'kept' FROM ({{timed_lookup}}) ANTI JOIN rebuilt USING (card_id)

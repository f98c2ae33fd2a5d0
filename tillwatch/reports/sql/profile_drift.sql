WITH postcodes AS ({{known_postcodes}})
SELECT card_id, o.ucl AS old_ucl, n.ucl AS new_ucl,
       CASE WHEN isfinite(o.ucl) AND isfinite(n.ucl) AND o.ucl > 0 THEN n.ucl / o.ucl END AS ucl_ratio,
       CASE WHEN o.score IS NULL OR n.score IS NULL THEN 'unknown'
            WHEN o.score >= 200 AND n.score < 200 THEN 'blocked'
            WHEN o.score < 200 AND n.score >= 200 THEN 'cleared' ELSE 'none' END AS score_change,
       {{great_circle_km}} AS moved_km, date_diff('second', o.txn_ts, n.txn_ts) AS time_shift_s
FROM ({{timed_lookup}}) o JOIN ({{card_profile}}) n USING (card_id)
LEFT JOIN postcodes here ON here.postcode = n.postcode
LEFT JOIN postcodes there ON there.postcode = o.postcode

WITH postcodes AS ({{known_postcodes}}),
measured AS (
    SELECT m.seq, m.card_id, m.postcode, l.ucl, l.score, l.postcode AS last_postcode, l.txn_ts AS last_ts,
           here.latitude, here.longitude, there.latitude AS last_latitude, there.longitude AS last_longitude,
           {{great_circle_km}} AS distance_km, date_diff('second', l.txn_ts, m.txn_ts) AS elapsed_s
    FROM ({{parse_transactions}}) m
    LEFT JOIN ({{timed_lookup}}) l ON l.card_id = m.card_id
    LEFT JOIN postcodes here ON here.postcode = m.postcode
    LEFT JOIN postcodes there ON there.postcode = l.postcode)
SELECT *, CASE WHEN distance_km IS NULL OR elapsed_s IS NULL THEN NULL
               WHEN elapsed_s <= 0 THEN 1.7976931348623157e308
               ELSE distance_km / elapsed_s END AS speed_kmps
FROM measured

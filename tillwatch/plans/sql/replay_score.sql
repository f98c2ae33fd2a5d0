SELECT seq, card_id, last_postcode, last_ts, distance_km, elapsed_s, speed_kmps,
       low_score, over_ucl, too_fast, status, reason
FROM ({{standard_verdicts}})

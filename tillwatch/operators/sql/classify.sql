WITH screened AS (
    SELECT t.*, m.amount,
           CASE WHEN m.card_id IS NULL OR m.amount IS NULL OR m.postcode IS NULL THEN 'bad_payload'
                WHEN ucl IS NULL OR NOT isfinite(ucl) OR score IS NULL OR last_postcode IS NULL OR last_ts IS NULL
                    THEN 'no_profile'
                WHEN distance_km IS NULL THEN 'unknown_postcode'
                WHEN m.txn_ts IS NULL THEN 'bad_timestamp' END AS reason
    FROM ({{travel_speed}}) t JOIN ({{parse_transactions}}) m USING (seq))
SELECT seq, card_id,
       CASE WHEN reason IS NULL THEN score < 200 END AS low_score,
       CASE WHEN reason IS NULL THEN amount > ucl END AS over_ucl,
       CASE WHEN reason IS NULL THEN speed_kmps > 0.25 END AS too_fast,
       CASE WHEN reason IS NOT NULL THEN 'UNSCORED'
            WHEN low_score OR over_ucl OR too_fast THEN 'FRAUD' ELSE 'GENUINE' END AS status,
       reason
FROM screened

WITH checked AS (
    SELECT *,
           EXISTS (FROM card_member m WHERE m.card_id = t.card_id) AS card_listed,
           EXISTS (FROM card_member m WHERE m.card_id = t.card_id AND m.member_id = t.member_id) AS holder_listed,
           EXISTS (FROM member_score s WHERE s.member_id = t.member_id AND score IS NOT NULL) AS scored
    FROM ({{timed_ledger}}) t LEFT JOIN ({{known_postcodes}}) USING (postcode))
SELECT coalesce(strftime(txn_ts, '%Y-%m'), 'unknown') AS txn_month, count(*) AS total_rows,
       count(*) FILTER (card_id IS NULL OR member_id IS NULL OR pos_id IS NULL) AS null_ids,
       count(*) FILTER (amount IS NULL OR NOT isfinite(amount)) AS bad_amount,
       count(*) FILTER (latitude IS NULL) AS unknown_postcode,
       count(*) FILTER (status IS NULL OR status NOT IN ('GENUINE', 'FRAUD')) AS odd_status,
       count(*) FILTER (card_id IS NOT NULL AND NOT card_listed) AS unknown_card,
       count(*) FILTER (card_listed AND member_id IS NOT NULL AND NOT holder_listed) AS wrong_member,
       count(*) FILTER (member_id IS NOT NULL AND NOT scored) AS unscored_member
FROM checked
GROUP BY txn_month

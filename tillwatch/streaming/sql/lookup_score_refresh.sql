WITH newest AS (
    SELECT card_id, score, modified_at
    FROM member_score_changes JOIN card_member USING (member_id)
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY modified_at DESC, import_seq DESC) = 1)
SELECT card_id, ucl, postcode, transaction_dt, coalesce(newest.score, card_lookup.score) AS score,
       make_timestamp(epoch_us(modified_at)) AS score_modified_at
FROM card_lookup LEFT JOIN newest USING (card_id)

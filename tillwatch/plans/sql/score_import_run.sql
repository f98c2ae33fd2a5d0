WITH changes AS (
    SELECT DISTINCT card_id, member_id, score, modified_at, import_seq,
           time_bucket(INTERVAL 4 HOUR, make_timestamp(epoch_us(modified_at))) + INTERVAL 4 HOUR AS due
    FROM member_score_changes JOIN card_member USING (member_id)
    WHERE score IS NOT NULL),
winners AS (
    SELECT i.due AS imported_at, i.card_id, c.member_id, c.score AS new_score
    FROM (SELECT DISTINCT card_id, due FROM changes) i JOIN changes c ON c.card_id = i.card_id AND c.due <= i.due
    QUALIFY row_number() OVER (PARTITION BY i.card_id, i.due ORDER BY modified_at DESC, import_seq DESC) = 1),
steps AS (
    SELECT imported_at, card_id, member_id,
           coalesce(lag(new_score) OVER (PARTITION BY card_id ORDER BY imported_at), score) AS old_score, new_score
    FROM winners JOIN card_lookup USING (card_id))
SELECT *, CASE WHEN old_score IS NULL THEN 'unknown'
               WHEN old_score >= 200 AND new_score < 200 THEN 'blocked'
               WHEN old_score < 200 AND new_score >= 200 THEN 'cleared' ELSE 'none' END AS effect
FROM steps WHERE old_score IS DISTINCT FROM new_score

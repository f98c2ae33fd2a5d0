WITH held AS (SELECT DISTINCT member_id, card_id FROM card_member WHERE member_id IS NOT NULL),
limits AS (
    SELECT member_id, count(card_id) AS cards, coalesce(sum(ucl) FILTER (isfinite(ucl)), 0) AS total_ucl
    FROM held LEFT JOIN card_lookup USING (card_id) GROUP BY member_id),
spending AS (
    SELECT held.member_id,
           coalesce(sum(amount) FILTER (status = 'GENUINE' AND isfinite(amount)), 0) AS genuine_amount,
           coalesce(sum(amount) FILTER (status = 'FRAUD' AND isfinite(amount)), 0) AS fraud_amount,
           count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards
    FROM held LEFT JOIN card_transactions USING (card_id) GROUP BY held.member_id)
SELECT member_id, (SELECT min(score) FROM member_score s WHERE s.member_id = limits.member_id) AS score,
       cards, total_ucl, genuine_amount, fraud_amount, fraud_cards
FROM limits JOIN spending USING (member_id)

SELECT card_id, min(score) AS score
FROM card_member JOIN member_score USING (member_id)
WHERE card_id IS NOT NULL
GROUP BY card_id

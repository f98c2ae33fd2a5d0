WITH live AS (SELECT card_id, count(*) AS messages FROM ({{parse_transactions}}) GROUP BY card_id),
past AS (SELECT card_id, count(*) AS ledger_rows FROM card_transactions GROUP BY card_id),
cards AS (SELECT card_id FROM card_member UNION SELECT card_id FROM live UNION SELECT card_id FROM past),
checked AS (
    SELECT card_id,
           CASE WHEN NOT EXISTS (FROM card_member m WHERE m.card_id = cards.card_id AND member_id IS NOT NULL)
                    THEN 'no_member'
                WHEN s.score IS NULL THEN 'no_score'
                WHEN NOT EXISTS (FROM card_transactions t WHERE t.card_id = cards.card_id AND status = 'GENUINE')
                    THEN 'no_genuine'
                WHEN ucl IS NULL THEN 'no_ucl'
                WHEN txn_ts IS NULL OR latitude IS NULL THEN 'no_position' END AS gap,
           coalesce(ledger_rows, 0) AS ledger_rows, coalesce(messages, 0) AS messages
    FROM cards LEFT JOIN live USING (card_id) LEFT JOIN past USING (card_id)
    LEFT JOIN ({{lowest_card_scores}}) s USING (card_id)
    LEFT JOIN ({{card_profile}}) USING (card_id)
    LEFT JOIN ({{known_postcodes}}) USING (postcode))
SELECT * FROM checked WHERE card_id IS NOT NULL AND gap IS NOT NULL

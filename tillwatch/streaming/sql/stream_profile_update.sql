SELECT *
FROM ({{card_profile}})
JOIN (SELECT card_id, count(*) AS genuine_rows FROM card_transactions WHERE status = 'GENUINE' GROUP BY card_id)
    USING (card_id)

WITH time_texts AS (
    SELECT card_purchase_dt AS text FROM card_member UNION SELECT card_purchase_dt FROM card_member_changes),
times AS ({{valid_times}}),
reached AS (SELECT max(valid_time) AS last_value FROM card_member JOIN times ON card_purchase_dt = text)
SELECT *, NULL::BIGINT AS import_seq FROM card_member
UNION ALL
SELECT card_id, member_id, member_joining_dt, card_purchase_dt, country, city, import_seq
FROM reached, card_member_changes JOIN times ON card_purchase_dt = text
WHERE last_value IS NULL OR valid_time > last_value

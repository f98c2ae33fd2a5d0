WITH changed AS (
    SELECT card_id, member_id, member_joining_dt, card_purchase_dt, country, city,
           make_timestamp(epoch_us(modified_at)) AS modified_at
    FROM card_member_changes c
    WHERE card_id IS NOT NULL AND c.modified_at >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY c.modified_at DESC, import_seq DESC) = 1)
SELECT * FROM changed
UNION ALL
SELECT *, NULL FROM card_member ANTI JOIN changed USING (card_id)

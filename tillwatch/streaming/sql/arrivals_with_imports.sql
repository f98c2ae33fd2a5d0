-- Parsed messages with the imported score in force when each was received.
WITH parsed AS MATERIALIZED ({{parse_transactions}}),
in_force AS (
    SELECT seq, c.score AS imported_score
    FROM parsed JOIN pos_messages USING (seq)
    JOIN card_member holder ON holder.card_id = parsed.card_id
    JOIN member_score_changes c ON c.member_id = holder.member_id
    WHERE c.score IS NOT NULL AND imported_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY modified_at DESC, import_seq DESC) = 1)
SELECT * FROM parsed LEFT JOIN in_force USING (seq)

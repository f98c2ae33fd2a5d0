-- Parsed messages with no imported scores.
SELECT *, NULL::INTEGER AS imported_score FROM ({{parse_transactions}})

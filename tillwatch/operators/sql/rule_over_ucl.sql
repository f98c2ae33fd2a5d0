SELECT seq, card_id, amount, ucl, CASE WHEN isfinite(ucl) THEN amount > ucl END AS over_ucl
FROM ({{parse_transactions}}) LEFT JOIN card_lookup USING (card_id)

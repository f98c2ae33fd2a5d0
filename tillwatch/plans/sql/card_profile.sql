SELECT card_id, ucl, postcode, txn_ts, score
FROM ({{card_ucl}}) JOIN ({{last_location}}) USING (card_id) JOIN ({{lowest_card_scores}}) USING (card_id)

SELECT seq, card_id, postcode, ucl, score, last_postcode, last_ts FROM ({{travel_speed}})

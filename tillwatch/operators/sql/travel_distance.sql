SELECT seq, card_id, postcode, last_postcode, distance_km FROM ({{travel_speed}})

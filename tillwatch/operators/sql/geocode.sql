SELECT seq, card_id, postcode, last_postcode, latitude, longitude, last_latitude, last_longitude FROM ({{travel_speed}})

SELECT seq, card_id, distance_km, elapsed_s, speed_kmps > 0.25 AS too_fast FROM ({{travel_speed}})

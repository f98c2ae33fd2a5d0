SELECT seq, card_id, score, score < 200 AS low_score FROM ({{travel_speed}})

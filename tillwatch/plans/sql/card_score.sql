SELECT card_id, score FROM card_member JOIN member_score USING (member_id)

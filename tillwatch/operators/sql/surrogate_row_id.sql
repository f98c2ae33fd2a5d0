SELECT seq, left(sha256(concat_ws(chr(10), 'ledger row', 'scorer', seq)), 32) AS row_id FROM pos_messages

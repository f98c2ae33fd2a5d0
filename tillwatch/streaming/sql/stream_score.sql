SELECT seq, card_id, member_id, amount, postcode, pos_id, txn_ts, low_score, over_ucl, too_fast, status, reason
FROM ({{standard_verdicts}})

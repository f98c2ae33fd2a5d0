-- The stored lookup, with limits that do not move.
SELECT card_id, ucl, postcode, txn_ts, score, NULL::DOUBLE[] AS amounts FROM ({{timed_lookup}})

-- The verdicts so far, `appended`, plus those of the cycle in `next_cycle`, which starts by publishing profiles.
WITH rebuilt AS MATERIALIZED ({{profiles_with_verdicts}}),
moved AS (
    SELECT card_id, postcode, txn_ts FROM appended WHERE status = 'GENUINE'
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY cycle_no DESC, seq DESC) = 1),
starts_from AS (
    SELECT card_id, ucl, postcode, txn_ts, score, NULL::DOUBLE[] AS amounts FROM rebuilt
    UNION ALL
    SELECT card_id, ucl, coalesce(moved.postcode, l.postcode), coalesce(moved.txn_ts, l.txn_ts), score, amounts
    FROM ({{fixed_limit_lookup}}) l LEFT JOIN moved USING (card_id) ANTI JOIN rebuilt USING (card_id)),
arrivals AS (SELECT * FROM cycled SEMI JOIN next_cycle USING (cycle_no)),
thresholds AS ({{computed_limit_thresholds}})
SELECT * FROM appended
UNION ALL
SELECT seq, cycle_no, card_id, amount, postcode, txn_ts, ucl, status, reason FROM ({{sequential_verdicts}}), next_cycle

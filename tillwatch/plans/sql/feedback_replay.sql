WITH cycled AS MATERIALIZED (
    SELECT m.*, CASE WHEN received_at < TIMESTAMPTZ '2024-05-08 00:00:00+00' THEN 1
                     WHEN received_at < TIMESTAMPTZ '2024-05-15 00:00:00+00' THEN 2
                     WHEN received_at < TIMESTAMPTZ '2024-05-22 00:00:00+00' THEN 3 ELSE 4 END AS cycle_no
    FROM ({{plain_arrivals}}) m JOIN pos_messages USING (seq)),
at_start AS (
    SELECT seq, cycle_no, card_id, amount, postcode, txn_ts, 0e0 AS ucl, '' AS status, '' AS reason
    FROM cycled LIMIT 0),
after_1 AS MATERIALIZED (
    WITH appended AS (FROM at_start), next_cycle AS (SELECT 1 AS cycle_no) FROM ({{verdicts_after_next_cycle}})),
after_2 AS MATERIALIZED (
    WITH appended AS (FROM after_1), next_cycle AS (SELECT 2 AS cycle_no) FROM ({{verdicts_after_next_cycle}})),
after_3 AS MATERIALIZED (
    WITH appended AS (FROM after_2), next_cycle AS (SELECT 3 AS cycle_no) FROM ({{verdicts_after_next_cycle}})),
after_4 AS MATERIALIZED (
    WITH appended AS (FROM after_3), next_cycle AS (SELECT 4 AS cycle_no) FROM ({{verdicts_after_next_cycle}}))
SELECT seq, cycle_no, card_id, ucl, status, reason FROM after_4

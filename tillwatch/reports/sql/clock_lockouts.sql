WITH verdicts AS MATERIALIZED (
    SELECT *, date_diff('second', date_trunc('second', make_timestamp(epoch_us(received_at))), txn_ts) AS ahead_s
    FROM ({{standard_verdicts}}) JOIN pos_messages USING (seq))
SELECT cause.pos_id, count(DISTINCT cause.seq) AS accepted_ahead, max(cause.ahead_s) AS max_ahead_s,
       count(DISTINCT victim.card_id) AS locked_cards, count(victim.seq) AS declines,
       coalesce(sum(victim.amount) FILTER (victim.amount > 0), 0) AS declined_amount
FROM verdicts cause
LEFT JOIN verdicts victim
    ON victim.last_seq = cause.seq AND victim.txn_ts <= cause.txn_ts AND NOT victim.low_score AND NOT victim.over_ucl
WHERE cause.status = 'GENUINE' AND cause.ahead_s > 300
GROUP BY cause.pos_id

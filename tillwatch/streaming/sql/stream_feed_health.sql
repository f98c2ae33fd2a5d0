WITH delays AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received,
           date_diff('second', txn_ts, date_trunc('second', received)) AS delay_s
    FROM ({{parse_transactions}}) JOIN pos_messages USING (seq))
SELECT date_trunc('hour', received) AS hour_start, count(*) AS messages,
       count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (well_formed AND (card_id IS NULL OR amount IS NULL OR postcode IS NULL OR txn_ts IS NULL))
           AS incomplete,
       count(*) FILTER (delay_s > 300) AS late, count(*) FILTER (delay_s < -300) AS ahead, max(delay_s) AS max_delay_s
FROM delays
GROUP BY hour_start

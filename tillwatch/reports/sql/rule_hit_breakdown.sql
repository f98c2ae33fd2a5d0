SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date,
       CASE status WHEN 'UNSCORED' THEN reason WHEN 'GENUINE' THEN 'none'
            ELSE concat_ws('+', if(low_score, 'low_score', NULL), if(over_ucl, 'over_ucl', NULL),
                           if(too_fast, 'too_fast', NULL)) END AS cause,
       status, count(*) AS messages, count(DISTINCT card_id) AS cards, coalesce(sum(amount), 0) AS total_amount
FROM ({{standard_verdicts}}) JOIN pos_messages USING (seq)
GROUP BY ALL

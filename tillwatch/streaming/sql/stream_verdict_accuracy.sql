SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date, count(*) AS messages,
       count(*) FILTER (status = 'UNSCORED') AS unscored,
       count(*) FILTER (status != 'UNSCORED' AND finding IS NULL) AS unconfirmed,
       count(*) FILTER (status = 'FRAUD' AND finding = 'FRAUD') AS true_pos,
       count(*) FILTER (status = 'FRAUD' AND finding = 'GENUINE') AS false_pos,
       count(*) FILTER (status = 'GENUINE' AND finding = 'FRAUD') AS false_neg,
       count(*) FILTER (status = 'GENUINE' AND finding = 'GENUINE') AS true_neg,
       coalesce(sum(amount) FILTER (amount > 0 AND status = 'GENUINE' AND finding = 'FRAUD'), 0) AS missed_amount,
       coalesce(sum(amount) FILTER (amount > 0 AND status = 'FRAUD' AND finding = 'GENUINE'), 0) AS blocked_amount,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM ({{standard_verdicts}}) JOIN pos_messages USING (seq) LEFT JOIN ({{findings}}) USING (seq)
GROUP BY received_date

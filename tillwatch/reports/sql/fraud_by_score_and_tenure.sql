WITH time_texts AS (SELECT card_purchase_dt AS text FROM card_member),
issued AS (
    SELECT card_id, min(valid_time) AS issued_ts
    FROM card_member JOIN ({{valid_times}}) ON card_purchase_dt = text GROUP BY card_id),
aged AS (
    SELECT card_id, status, score, date_diff('second', issued_ts, txn_ts) / 86400 AS age
    FROM ({{timed_ledger}}) LEFT JOIN issued USING (card_id) LEFT JOIN ({{lowest_card_scores}}) USING (card_id)
    WHERE status IN ('GENUINE', 'FRAUD'))
SELECT CASE WHEN score IS NULL THEN 'unknown' WHEN score < 200 THEN 'under_200' WHEN score < 400 THEN '200_399'
            WHEN score < 600 THEN '400_599' ELSE '600_up' END AS score_band,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'before_issue' WHEN age < 90 THEN 'new'
            WHEN age < 365 THEN 'first_year' ELSE 'older' END AS tenure_band,
       count(*) AS txn_rows, count(DISTINCT card_id) AS cards, count(*) FILTER (status = 'FRAUD') AS fraud_rows,
       fraud_rows / txn_rows AS fraud_rate
FROM aged
GROUP BY score_band, tenure_band

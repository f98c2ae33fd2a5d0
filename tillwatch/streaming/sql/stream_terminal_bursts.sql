SELECT pos_id, window_start, count(*) AS messages, count(*) FILTER (status = 'FRAUD') AS declines,
       count(DISTINCT card_id) FILTER (status = 'FRAUD') AS declined_cards
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, txn_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM ({{standard_verdicts}})
    WHERE status <> 'UNSCORED' AND pos_id IS NOT NULL)
GROUP BY pos_id, window_start
HAVING declines >= 3

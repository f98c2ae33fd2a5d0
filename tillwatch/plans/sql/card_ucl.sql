SELECT card_id, CAST(count(used) AS INTEGER) AS amount_count, avg(used) AS mean_amount,
       avg(used) + 3 * stddev_pop(used) AS ucl
FROM (SELECT card_id, CASE WHEN isfinite(amount) THEN amount END AS used FROM ({{last_n_genuine}}))
GROUP BY card_id

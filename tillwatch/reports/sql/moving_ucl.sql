SELECT row_id, card_id, CAST(len(earlier_amounts[:10]) AS INTEGER) AS history_rows, list_avg(used) AS moving_avg,
       list_avg(used) + 3 * list_stddev_pop(used) AS ucl,
       CASE WHEN isfinite(amount) THEN amount - ucl > 1e-6 END AS over_ucl
FROM (SELECT *, list_filter(earlier_amounts[:10], lambda a: isfinite(a)) AS used FROM ({{earlier_genuine_amounts}}))

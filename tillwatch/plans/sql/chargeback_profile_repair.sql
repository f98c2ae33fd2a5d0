WITH ledger AS MATERIALIZED (
    SELECT card_id, amount, postcode, txn_ts, row_id, NULL::BIGINT AS seq, status AS recorded, status AS corrected
    FROM ({{timed_ledger}})
    UNION ALL
    SELECT card_id, amount, postcode, txn_ts, NULL, seq, status,
           if(status = 'UNSCORED', status, coalesce(finding, status))
    FROM ({{standard_verdicts}}) LEFT JOIN ({{findings}}) USING (seq)),
newest AS (
    SELECT *, CASE WHEN isfinite(amount) THEN amount END AS used,
           row_number() OVER (PARTITION BY card_id, repaired
                              ORDER BY txn_ts DESC NULLS LAST, seq DESC NULLS LAST, row_id DESC) AS recency
    FROM (SELECT *, unnest([false, true]) AS repaired FROM ledger)
    WHERE if(repaired, corrected, recorded) = 'GENUINE'
    QUALIFY recency <= 10),
profiles AS (
    SELECT card_id, repaired, avg(used) + 3 * stddev_pop(used) AS ucl, max(postcode) FILTER (recency = 1) AS postcode,
           max(txn_ts) FILTER (recency = 1) AS txn_ts
    FROM newest GROUP BY card_id, repaired),
cards AS (
    SELECT card_id, count(*) FILTER (corrected = 'FRAUD') AS to_fraud,
           count(*) FILTER (corrected = 'GENUINE') AS to_genuine
    FROM ledger WHERE corrected != recorded GROUP BY card_id)
SELECT cards.*, a.ucl AS old_ucl, b.ucl, b.postcode, b.txn_ts
FROM cards
LEFT JOIN profiles a ON a.card_id = cards.card_id AND NOT a.repaired
LEFT JOIN profiles b ON b.card_id = cards.card_id AND b.repaired

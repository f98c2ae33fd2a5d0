SELECT card_id, count(DISTINCT pos_id) AS terminals, max(victim_share) AS worst_victim_share,
       min(txn_ts) AS first_exposed_ts, max(txn_ts) AS last_exposed_ts
FROM ({{timed_ledger}}) visit JOIN ({{common_point_of_purchase}}) USING (pos_id)
WHERE status = 'GENUINE' AND card_id IS NOT NULL AND victim_share >= 0.25
  AND txn_ts BETWEEN first_suspect_ts AND last_suspect_ts
  AND NOT EXISTS (FROM card_transactions t WHERE t.card_id = visit.card_id AND t.status = 'FRAUD')
GROUP BY card_id

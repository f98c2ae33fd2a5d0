WITH parsed AS MATERIALIZED ({{parse_transactions}})
SELECT purchase.seq, card_id, purchase.amount, count(*) AS probes,
       first(probe.seq ORDER BY probe.txn_ts DESC, probe.seq DESC) AS probe_seq,
       min(date_diff('second', probe.txn_ts, purchase.txn_ts)) AS gap_s
FROM parsed purchase JOIN parsed probe USING (card_id)
WHERE purchase.amount >= 100 AND probe.amount > 0 AND probe.amount <= 2
  AND date_diff('second', probe.txn_ts, purchase.txn_ts) BETWEEN 1 AND 3600
GROUP BY purchase.seq, card_id, purchase.amount

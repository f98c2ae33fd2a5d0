WITH deliveries AS MATERIALIZED (
    SELECT *, CASE WHEN card_id IS NULL OR txn_ts IS NULL THEN seq
                   ELSE min(seq) OVER (PARTITION BY card_id, member_id, amount, pos_id, postcode, txn_ts)
              END AS first_seq
    FROM ({{plain_arrivals}})),
arrivals AS (SELECT * FROM deliveries WHERE seq = first_seq),
starts_from AS ({{fixed_limit_lookup}}),
thresholds AS ({{standard_thresholds}})
SELECT d.seq, first_seq, d.seq <> first_seq AS redelivered, v.card_id, status, reason
FROM deliveries d JOIN ({{sequential_verdicts}}) v ON v.seq = d.first_seq

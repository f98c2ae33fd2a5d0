WITH arrivals AS ({{plain_arrivals}}), starts_from AS ({{fixed_limit_lookup}}),
thresholds AS (SELECT 250 AS min_score, 0.5e0 AS max_kmps, 1.25e0 AS ucl_factor, 1e-6 AS ucl_margin)
SELECT seq, o.card_id, o.amount, o.status AS old_status, n.status AS new_status,
       o.last_postcode <> n.last_postcode OR o.last_ts <> n.last_ts AS position_differs
FROM ({{standard_verdicts}}) o JOIN ({{sequential_verdicts}}) n USING (seq)
WHERE o.status <> n.status

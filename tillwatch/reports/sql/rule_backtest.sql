WITH flagged AS (
    SELECT status = 'FRAUD' AS fraud, coalesce(score < 200, false) AS low_score, coalesce(over_ucl, false) AS over_ucl,
           row_id IN (SELECT row_id FROM ({{impossible_travel_audit}})) AS too_fast
    FROM ({{moving_ucl}}) JOIN card_transactions USING (row_id, card_id)
    LEFT JOIN ({{lowest_card_scores}}) USING (card_id)
    WHERE status IN ('FRAUD', 'GENUINE')),
per_rule AS (
    SELECT rule_name, fraud,
           CASE rule_name WHEN 'low_score' THEN low_score WHEN 'over_ucl' THEN over_ucl WHEN 'too_fast' THEN too_fast
                ELSE low_score OR over_ucl OR too_fast END AS hit
    FROM (VALUES ('low_score'), ('over_ucl'), ('too_fast'), ('any')) rules(rule_name) LEFT JOIN flagged ON true)
SELECT rule_name, count(*) FILTER (hit AND fraud) AS true_pos, count(*) FILTER (hit AND NOT fraud) AS false_pos,
       count(*) FILTER (NOT hit AND fraud) AS false_neg, count(*) FILTER (NOT hit AND NOT fraud) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM per_rule
GROUP BY rule_name

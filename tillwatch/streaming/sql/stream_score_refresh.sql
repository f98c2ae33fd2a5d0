WITH arrivals AS ({{arrivals_with_imports}}),
starts_from AS ({{fixed_limit_lookup}}),
thresholds AS ({{standard_thresholds}})
SELECT seq, card_id, score, low_score, over_ucl, too_fast, status, reason FROM ({{sequential_verdicts}})

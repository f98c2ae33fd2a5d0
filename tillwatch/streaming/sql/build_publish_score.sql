WITH arrivals AS ({{plain_arrivals}}),
starts_from AS (SELECT *, NULL::DOUBLE[] AS amounts FROM ({{profile_upsert}})),
thresholds AS ({{computed_limit_thresholds}})
SELECT seq, card_id, ucl, score, low_score, over_ucl, too_fast, status, reason FROM ({{sequential_verdicts}})

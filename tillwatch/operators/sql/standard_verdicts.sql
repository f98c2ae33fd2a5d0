-- Every message, judged in arrival order against the stored lookup by the standard rules.
WITH arrivals AS ({{plain_arrivals}}), starts_from AS ({{fixed_limit_lookup}}), thresholds AS ({{standard_thresholds}})
SELECT * FROM ({{sequential_verdicts}})

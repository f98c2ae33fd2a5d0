WITH recent AS (
    SELECT card_id, list(amount ORDER BY recency DESC) AS amounts
    FROM ({{last_n_genuine}}) WHERE isfinite(amount) GROUP BY card_id),
starts_from AS (
    SELECT l.*, coalesce(amounts, []) AS amounts FROM ({{timed_lookup}}) l LEFT JOIN recent USING (card_id)),
arrivals AS ({{plain_arrivals}}),
thresholds AS ({{computed_limit_thresholds}})
SELECT seq, card_id, CASE WHEN reason IS NULL THEN ucl END AS ucl, over_ucl, status, reason
FROM ({{sequential_verdicts}})

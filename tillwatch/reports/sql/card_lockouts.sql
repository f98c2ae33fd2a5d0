WITH scored AS (
    SELECT *, min(seq) FILTER (status = 'GENUINE') OVER (
        PARTITION BY card_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS cleared_seq
    FROM ({{standard_verdicts}}) WHERE status <> 'UNSCORED')
SELECT card_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS declines,
       count(*) FILTER (low_score) AS low_score_hits, count(*) FILTER (over_ucl) AS over_ucl_hits,
       count(*) FILTER (too_fast) AS too_fast_hits, cleared_seq
FROM scored
WHERE status = 'FRAUD'
GROUP BY card_id, cleared_seq
HAVING declines >= 3

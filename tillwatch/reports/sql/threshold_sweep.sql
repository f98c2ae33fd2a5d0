WITH grid AS (
    FROM (VALUES (5), (10), (20)) a(history_size), (VALUES (2), (3), (4)) b(sigmas),
         (VALUES (150), (200), (250)) c(min_score), (VALUES (450), (900), (1800)) d(max_kmh)),
population AS MATERIALIZED (
    SELECT history_size, e.status = 'FRAUD' AS fraud, CASE WHEN isfinite(amount) THEN amount END AS paid, score,
           elapsed_s, distance_km,
           list_avg(list_filter(earlier_amounts[:history_size], lambda a: isfinite(a))) AS mean,
           list_stddev_pop(list_filter(earlier_amounts[:history_size], lambda a: isfinite(a))) AS deviation
    FROM (SELECT DISTINCT history_size FROM grid), ({{earlier_genuine_amounts}}) e
    LEFT JOIN ({{past_travel}}) USING (row_id, card_id)
    LEFT JOIN ({{lowest_card_scores}}) USING (card_id)
    WHERE e.status IN ('FRAUD', 'GENUINE')),
tried AS (
    SELECT *, coalesce(score < min_score OR paid - (mean + sigmas * deviation) > 1e-6
                       OR elapsed_s = 0 OR distance_km / elapsed_s > max_kmh / 3600, false) AS hit
    FROM grid LEFT JOIN population USING (history_size))
SELECT history_size, sigmas, min_score, max_kmh,
       count(*) FILTER (hit AND fraud) AS true_pos, count(*) FILTER (hit AND NOT fraud) AS false_pos,
       count(*) FILTER (NOT hit AND fraud) AS false_neg, count(*) FILTER (NOT hit AND NOT fraud) AS true_neg,
       coalesce(sum(paid) FILTER (hit AND fraud AND paid > 0), 0) AS caught_amount,
       coalesce(sum(paid) FILTER (hit AND NOT fraud AND paid > 0), 0) AS blocked_amount
FROM tried
GROUP BY history_size, sigmas, min_score, max_kmh

-- Steps through each card's messages, carrying its position, its limit and its ten newest genuine rows.
-- `day` is the latest date of arrival so far, so it changes exactly at the renewals.
WITH RECURSIVE
postcodes AS MATERIALIZED ({{known_postcodes}}),
days AS (SELECT seq, max(floor(epoch(received_at) / 86400)) OVER (ORDER BY seq) AS day FROM pos_messages),
queued AS MATERIALIZED (
    SELECT m.*, day, {postcode: m.postcode, ts: txn_ts, latitude: latitude, longitude: longitude} AS here,
           row_number() OVER (PARTITION BY card_id ORDER BY seq) AS turn
    FROM ({{arrivals_with_imports}}) m JOIN days USING (seq) LEFT JOIN postcodes USING (postcode)),
history AS (
    SELECT card_id,
           list({ts: coalesce(txn_ts, TIMESTAMP '-infinity'), place: -recency::BIGINT,
                 amount: CASE WHEN isfinite(amount) THEN amount END}) AS newest
    FROM ({{last_n_genuine}}) GROUP BY card_id),
steps AS (
    SELECT card_id, 0::BIGINT AS turn, NULL::DOUBLE AS day, ucl, score AS stored_score, score,
           coalesce(newest, []) AS newest,
           {postcode: l.postcode, ts: txn_ts, latitude: latitude, longitude: longitude} AS there,
           NULL::VARCHAR AS reason, NULL::BOOLEAN[] AS flags
    FROM ({{timed_lookup}}) l LEFT JOIN postcodes USING (postcode) LEFT JOIN history USING (card_id)
    UNION ALL
    SELECT card_id, turn, day, ucl_now, stored_score, score_now,
           CASE WHEN NOT list_bool_or(hits)
                THEN list_reverse_sort(list_append(newest, {ts: here.ts, place: turn, amount: amount}))[:10]
                ELSE newest END,
           CASE WHEN NOT list_bool_or(hits) THEN here ELSE there END, why, hits
    FROM (
        SELECT q.card_id, q.turn, q.day, q.amount, here, there, newest, stored_score,
               [kept.amount FOR kept IN newest] AS amounts,
               list_avg(amounts) + 3 * list_stddev_pop(amounts) AS renewed,
               coalesce(CASE WHEN q.day IS DISTINCT FROM s.day THEN renewed END, s.ucl) AS ucl_now,
               coalesce(imported_score, stored_score) AS score_now,
               CASE WHEN q.amount IS NULL OR here.postcode IS NULL THEN 'bad_payload'
                    WHEN ucl_now IS NULL OR NOT isfinite(ucl_now) OR score_now IS NULL OR there.postcode IS NULL
                        OR there.ts IS NULL THEN 'no_profile'
                    WHEN here.latitude IS NULL OR there.latitude IS NULL THEN 'unknown_postcode'
                    WHEN here.ts IS NULL THEN 'bad_timestamp' END AS why,
               {{great_circle_km}} AS km,
               date_diff('second', there.ts, here.ts) AS seconds,
               CASE WHEN why IS NULL
                    THEN [score_now < 200, q.amount - ucl_now > 1e-6, seconds <= 0 OR km / seconds > 0.25] END AS hits
        FROM steps s JOIN queued q ON q.card_id = s.card_id AND q.turn = s.turn + 1))
SELECT seq, card_id, ucl, score, flags[1] AS low_score, flags[2] AS over_ucl, flags[3] AS too_fast,
       CASE WHEN flags IS NULL THEN 'UNSCORED' WHEN list_bool_or(flags) THEN 'FRAUD' ELSE 'GENUINE' END AS status,
       CASE WHEN steps.turn IS NOT NULL THEN reason
            WHEN card_id IS NULL OR amount IS NULL OR postcode IS NULL THEN 'bad_payload'
            ELSE 'no_profile' END AS reason
FROM queued LEFT JOIN steps USING (card_id, turn)

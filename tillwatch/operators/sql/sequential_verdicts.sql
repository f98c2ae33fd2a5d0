-- Steps through each card's messages in arrival order. The enclosing statement supplies three tables:
--   arrivals     parsed messages, with an `imported_score` that overrides the profile's unless it is null;
--   starts_from  the lookup, with the `amounts` behind a moving limit, or null for a fixed one;
--   thresholds   one row of `min_score`, `max_kmps`, `ucl_factor` and `ucl_margin`.
WITH RECURSIVE
postcodes AS MATERIALIZED ({{known_postcodes}}),
screened AS MATERIALIZED (
    SELECT m.*, thresholds.*, p.ucl AS stored_ucl, p.amounts AS first_amounts,
           CASE WHEN p.card_id IS NOT NULL THEN coalesce(m.imported_score, p.score) END AS score,
           {postcode: m.postcode, ts: m.txn_ts, seq: m.seq, latitude: a.latitude, longitude: a.longitude} AS here,
           {postcode: p.postcode, ts: p.txn_ts, seq: NULL::BIGINT, latitude: b.latitude, longitude: b.longitude}
               AS first_position,
           CASE WHEN m.card_id IS NULL OR m.amount IS NULL OR m.postcode IS NULL THEN 'bad_payload'
                WHEN p.ucl IS NULL OR NOT isfinite(p.ucl) OR p.postcode IS NULL OR p.txn_ts IS NULL
                    OR coalesce(m.imported_score, p.score) IS NULL THEN 'no_profile'
                WHEN a.postcode IS NULL OR b.postcode IS NULL THEN 'unknown_postcode'
                WHEN m.txn_ts IS NULL THEN 'bad_timestamp' END AS reason
    FROM thresholds, arrivals m
    LEFT JOIN starts_from p ON p.card_id = m.card_id
    LEFT JOIN postcodes a ON a.postcode = m.postcode
    LEFT JOIN postcodes b ON b.postcode = p.postcode),
queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY seq) AS turn FROM screened WHERE reason IS NULL),
steps AS (
    SELECT card_id, 0::BIGINT AS turn, NULL::BIGINT AS seq, first_position AS judged_against, NULL::DOUBLE AS ucl,
           NULL::DOUBLE AS distance_km, NULL::BIGINT AS elapsed_s, [NULL::BOOLEAN] AS flags,
           first_position AS there, first_amounts AS amounts
    FROM queued WHERE turn = 1
    UNION ALL
    SELECT card_id, turn, seq, there, ucl_now, km, seconds, hits,
           CASE WHEN list_bool_or(hits) THEN there ELSE here END,
           CASE WHEN list_bool_or(hits) OR amounts IS NULL THEN amounts
                WHEN len(amounts) < 10 THEN list_append(amounts, amount)
                ELSE list_append(amounts[2:], amount) END
    FROM (
        SELECT q.card_id, q.turn, q.seq, q.amount, here, there, amounts,
               coalesce(list_avg(amounts) + 3 * list_stddev_pop(amounts), stored_ucl) AS ucl_now,
               {{great_circle_km}} AS km,
               date_diff('second', there.ts, here.ts) AS seconds,
               [score < min_score, amount - ucl_factor * ucl_now > ucl_margin, seconds <= 0 OR km / seconds > max_kmps]
                   AS hits
        FROM steps s JOIN queued q ON q.card_id = s.card_id AND q.turn = s.turn + 1))
SELECT m.seq, m.card_id, member_id, amount, postcode, pos_id, transaction_dt, txn_ts,
       coalesce(s.ucl, stored_ucl) AS ucl, score,
       judged_against.postcode AS last_postcode, judged_against.ts AS last_ts, judged_against.seq AS last_seq,
       distance_km, elapsed_s,
       CASE WHEN elapsed_s <= 0 THEN 1.7976931348623157e308 ELSE distance_km / elapsed_s END AS speed_kmps,
       flags[1] AS low_score, flags[2] AS over_ucl, flags[3] AS too_fast,
       CASE WHEN reason IS NOT NULL THEN 'UNSCORED' WHEN list_bool_or(flags) THEN 'FRAUD' ELSE 'GENUINE' END AS status,
       reason
FROM screened m LEFT JOIN steps s ON s.seq = m.seq

WITH objects AS (
    SELECT seq, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM pos_messages),
texts AS MATERIALIZED (
    SELECT seq, body IS NOT NULL AS well_formed, body ->> 'card_id' AS card, body ->> 'member_id' AS member,
           body ->> 'amount' AS paid, body ->> 'pos_id' AS pos, body ->> 'postcode' AS zip,
           body ->> 'transaction_dt' AS transaction_dt
    FROM objects),
time_texts AS (SELECT transaction_dt AS text FROM texts)
SELECT seq, well_formed,
       CASE WHEN regexp_full_match(card, '[+-]?[0-9]+') THEN TRY_CAST(card AS BIGINT) END AS card_id,
       CASE WHEN regexp_full_match(member, '[+-]?[0-9]+') THEN TRY_CAST(member AS BIGINT) END AS member_id,
       CASE WHEN regexp_full_match(paid, '[0-9.eE+-]+') AND isfinite(TRY_CAST(paid AS DOUBLE))
            THEN TRY_CAST(paid AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(pos, '[+-]?[0-9]+') THEN TRY_CAST(pos AS BIGINT) END AS pos_id,
       CASE WHEN regexp_full_match(zip, '[+-]?[0-9]+') THEN TRY_CAST(zip AS INTEGER) END AS postcode,
       transaction_dt, valid_time AS txn_ts
FROM texts LEFT JOIN ({{valid_times}}) ON transaction_dt = text

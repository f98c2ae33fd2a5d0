WITH entries AS (
    SELECT member_id, min(score) AS score, NULL::TIMESTAMP AS valid_from
    FROM member_score WHERE member_id IS NOT NULL AND score IS NOT NULL GROUP BY member_id
    UNION ALL
    SELECT member_id, arg_max(score, import_seq), make_timestamp(epoch_us(modified_at))
    FROM member_score_changes WHERE member_id IS NOT NULL AND score IS NOT NULL GROUP BY member_id, modified_at),
versions AS (
    FROM entries
    QUALIFY score IS DISTINCT FROM lag(score) OVER (PARTITION BY member_id ORDER BY valid_from NULLS FIRST))
SELECT member_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, score, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)

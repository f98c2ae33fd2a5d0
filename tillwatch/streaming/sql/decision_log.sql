WITH spelled AS (
    SELECT *, list_filter(
        list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'E', amount)),
        lambda text: CAST(text AS DOUBLE) = amount)[1] AS scientific
    FROM ({{standard_verdicts}}))
SELECT seq, concat_ws(',',
    coalesce(CAST(card_id AS VARCHAR), 'null'),
    CASE WHEN amount IS NULL THEN 'null'
         WHEN amount = 0 OR (abs(amount) >= 1e-3 AND abs(amount) < 1e7) THEN CAST(amount AS VARCHAR)
         ELSE split_part(scientific, 'E', 1) || 'E' || CAST(split_part(scientific, 'E', 2) AS INTEGER) END,
    coalesce(CAST(member_id AS VARCHAR), 'null'),
    coalesce(CAST(pos_id AS VARCHAR), 'null'),
    coalesce(CAST(postcode AS VARCHAR), 'null'),
    coalesce(transaction_dt, 'null')) || ' --> ' || status AS log_line
FROM spelled

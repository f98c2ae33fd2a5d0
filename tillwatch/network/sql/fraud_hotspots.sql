WITH counts AS (
    SELECT postcode AS near, count(*) AS used, count(*) FILTER (status = 'FRAUD') AS frauds
    FROM card_transactions SEMI JOIN ({{known_postcodes}}) USING (postcode)
    WHERE status IN ('GENUINE', 'FRAUD') GROUP BY postcode),
areas AS (
    SELECT postcode, count(*) AS area_postcodes, CAST(coalesce(sum(used), 0) AS BIGINT) AS txn_rows,
           CAST(coalesce(sum(frauds), 0) AS BIGINT) AS fraud_rows
    FROM ({{nearby_postcodes}}) LEFT JOIN counts USING (near) GROUP BY postcode)
SELECT *, fraud_rows / nullif(txn_rows, 0) AS fraud_rate,
       fraud_rows >= 5
           AND 2 * fraud_rows * (SELECT sum(used) FROM counts) >= 3 * txn_rows * (SELECT sum(frauds) FROM counts) AS hot
FROM areas

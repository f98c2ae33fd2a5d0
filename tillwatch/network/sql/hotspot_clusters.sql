WITH hot AS MATERIALIZED (SELECT postcode FROM ({{fraud_hotspots}}) WHERE hot),
edges AS MATERIALIZED (
    SELECT postcode AS a, near AS b FROM ({{nearby_postcodes}}) WHERE postcode IN (FROM hot) AND near IN (FROM hot)),
frauds AS (SELECT postcode AS node, count(*) AS own FROM card_transactions WHERE status = 'FRAUD' GROUP BY postcode)
SELECT node AS postcode, smallest AS cluster_id, count(*) OVER (PARTITION BY smallest) AS cluster_postcodes,
       CAST(sum(coalesce(own, 0)) OVER (PARTITION BY smallest) AS BIGINT) AS cluster_fraud_rows
FROM ({{smallest_connected_nodes}}) LEFT JOIN frauds USING (node)

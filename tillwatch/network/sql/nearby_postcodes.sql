-- Ordered pairs of known postcodes at most 10 km apart. A tenth of a degree of latitude is over 11 km.
WITH postcodes AS MATERIALIZED ({{known_postcodes}})
SELECT here.postcode, there.postcode AS near
FROM postcodes here JOIN postcodes there ON there.latitude BETWEEN here.latitude - 0.1 AND here.latitude + 0.1
WHERE {{great_circle_km}} <= 10

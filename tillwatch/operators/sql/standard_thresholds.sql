SELECT 200 AS min_score, 0.25e0 AS max_kmps, 1e0 AS ucl_factor, 0e0 AS ucl_margin

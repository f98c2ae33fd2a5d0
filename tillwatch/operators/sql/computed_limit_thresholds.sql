SELECT * REPLACE (1e-6 AS ucl_margin) FROM ({{standard_thresholds}})

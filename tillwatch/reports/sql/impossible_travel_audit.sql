SELECT * FROM ({{past_travel}}) WHERE elapsed_s = 0 OR distance_km / elapsed_s > 0.25

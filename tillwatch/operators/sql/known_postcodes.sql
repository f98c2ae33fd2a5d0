SELECT CAST(zip AS INTEGER) AS postcode, latitude, longitude, city, state_name, post_id
FROM zip_codes
WHERE regexp_full_match(zip, '[0-9]{1,9}') AND isfinite(latitude) AND isfinite(longitude)
QUALIFY row_number() OVER (PARTITION BY CAST(zip AS INTEGER) ORDER BY line_no DESC) = 1

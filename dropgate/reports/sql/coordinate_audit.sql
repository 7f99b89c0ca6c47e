WITH {{listings}}
SELECT row_id,
       batch_date,
       file_name,
       coalesce(latitude, 29.95) AS loc_latitude,
       coalesce(longitude, -90.07) AS loc_longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'half_default'
            WHEN longitude BETWEEN 25 AND 35 AND latitude BETWEEN -95 AND -85 THEN 'swapped'
            WHEN isnan(latitude) OR isnan(longitude) OR abs(latitude) > 90 OR abs(longitude) > 180
            THEN 'out_of_range'
            ELSE 'far' END AS problem
FROM listings
WHERE reject_reason IS NULL
  AND coalesce(latitude, longitude) IS NOT NULL
  AND (latitude BETWEEN 25 AND 35 AND longitude BETWEEN -95 AND -85) IS NOT TRUE

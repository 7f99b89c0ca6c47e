WITH {{listings}}
SELECT row_id,
       coalesce(latitude, 29.95) AS loc_latitude,
       coalesce(longitude, -90.07) AS loc_longitude,
       coalesce(easting, 3650000) AS gis_easting,
       coalesce(northing, 500000) AS gis_northing
FROM listings

WITH {{listings}},
cells AS (
    SELECT file_name,
           unnest(['address', 'type', 'bedroom_limit', 'guest_limit', 'expiration_date',
                   'loc_latitude', 'loc_longitude', 'gis_easting', 'gis_northing']) AS column_name,
           unnest([address, type, bedroom_limit, guest_limit, expiration_date, location, location, x, y])
               AS source,
           unnest([false, false, bedrooms IS NULL, guests IS NULL, expires IS NULL, latitude IS NULL,
                   longitude IS NULL, easting IS NULL, northing IS NULL]) AS is_unused
    FROM listings
    WHERE reject_reason IS NULL
)
SELECT file_name,
       column_name,
       count(*) AS n_rows,
       count(*) FILTER (source IS NULL) AS n_missing,
       count(source) FILTER (is_unused) AS n_unreadable,
       (n_missing + n_unreadable) / n_rows AS default_share
FROM cells
GROUP BY file_name, column_name

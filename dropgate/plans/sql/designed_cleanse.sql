WITH {{strict_listings}},
titled AS (
    SELECT *,
           [CASE WHEN regexp_matches(value, '{{visible}}') THEN array_to_string(
                [upper(word[1]) || lower(word[2:]) FOR word IN string_split(value, ' ')], ' ') END
            FOR value IN [address, type]] AS titles,
           coalesce(titles[1], name) AS filled_address,
           [coalesce(try_cast(regexp_replace(value, '{{space}}', '', 'g') AS INTEGER), 0)
            FOR value IN [bedroom_limit, guest_limit]] AS limits
    FROM strict_listings
    WHERE strict_reason IS NULL
)
SELECT row_id,
       batch_date,
       CASE WHEN regexp_matches(clean_name, '{{visible}}') THEN clean_name
            ELSE trim(regexp_replace(filled_address, '^\d+', ''), ' ') END AS name,
       filled_address AS address,
       coalesce(titles[2], 'Default Value - B&B') AS type,
       limits[1] AS bedroom_limit,
       limits[2] AS guest_limit,
       coalesce(by_day, DATE '2050-12-30') AS expiration_date,
       coalesce(latitude, 29.95) AS loc_latitude,
       coalesce(longitude, -90.07) AS loc_longitude,
       coalesce(easting, 3650000) AS gis_easting,
       coalesce(northing, 500000) AS gis_northing,
       data_lineage_id || '_20260213020000' AS data_lineage_id
FROM titled

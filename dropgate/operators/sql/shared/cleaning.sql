-- From raw_rows to listings (every row, with what it states) and cleansed (the published rows).
tokens AS (
    SELECT *,
           regexp_extract(expiration_date, '(?s)^[ \t]*(\d{1,2})([/-])(\d{1,2})([/-])(\d{1,4})(\D.*|)$',
                          ['a', 'sep1', 'b', 'sep2', 'y', 'tail']) AS written,
           [CASE WHEN regexp_full_match(
                     part, '(?i)[\t-\r ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[\t-\r ]*')
                 THEN regexp_replace(part, '[\t-\r ]', '', 'g')::DOUBLE END
            FOR part IN string_split(regexp_replace(location, '[()]', '', 'g'), ',')] AS degrees,
           [CASE WHEN regexp_full_match(axis, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)[\t-\r ]*')
                 THEN try_cast(regexp_extract(axis, '-') || '0' || regexp_extract(axis, '^[^\d.]*(\d*)', 1)
                               AS INTEGER) END
            FOR axis IN [x, y]] AS grid
    FROM raw_rows
),
candidates AS (
    SELECT *,
           written.a <> '' AND written.sep1 = written.sep2 AS has_date_shape,
           nullif(try_cast(written.y AS INTEGER), 0) AS year_number,
           try_cast(written.a AS INTEGER) AS a_number,
           try_cast(written.b AS INTEGER) AS b_number,
           CASE WHEN has_date_shape THEN try(make_date(year_number, b_number, a_number)) END AS by_day,
           CASE WHEN has_date_shape THEN try(make_date(year_number, a_number, b_number)) END AS by_month,
           [try_cast(part AS INTEGER) FOR part IN regexp_extract_all(written.tail, '\d+')] AS clock
    FROM tokens
),
listings AS (
    SELECT *,
           CASE WHEN name IS NULL AND address IS NULL THEN 'Missing mandatory fields'
                WHEN regexp_matches(bedroom_limit, '[^0-9]') THEN 'Invalid Bedroom Limit'
                WHEN regexp_matches(guest_limit, '[^0-9]') THEN 'Invalid Guest Limit'
           END AS reject_reason,
           nullif(lower(trim(address, ' ')), '') AS address_key,
           CASE WHEN by_month IS NOT NULL
                     AND regexp_matches(written.tail, '^ \d\d?:\d\d?:\d\d? [AaPp][Mm]')
                     AND clock[1] BETWEEN 1 AND 12 AND clock[2] < 60 AND clock[3] < 60
                THEN 'month_first_12h'
                WHEN by_day IS NOT NULL THEN 'day_first'
                WHEN by_month IS NOT NULL AND regexp_matches(written.tail, '^ \d\d?:\d\d?(\D|$)')
                     AND clock[1] < 24 AND clock[2] < 60
                THEN 'month_first_24h'
                ELSE 'default'
           END AS reading,
           CASE reading WHEN 'default' THEN NULL WHEN 'day_first' THEN by_day ELSE by_month END AS expires,
           CASE WHEN regexp_full_match(bedroom_limit, '\d+') THEN try_cast(bedroom_limit AS INTEGER) END
               AS bedrooms,
           CASE WHEN regexp_full_match(guest_limit, '\d+') THEN try_cast(guest_limit AS INTEGER) END
               AS guests,
           degrees[1] AS latitude,
           degrees[2] AS longitude,
           grid[1] AS easting,
           grid[2] AS northing,
           array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN
                            string_split(trim(regexp_replace(name, '^\d+', ''), ' '), ' ')], ' ')
               AS clean_name,
           regexp_replace(file_name, '\.csv$', '') AS data_lineage_id
    FROM candidates
),
cleansed AS (
    SELECT row_id,
           batch_date,
           clean_name AS name,
           coalesce(address, clean_name) AS address,
           coalesce(type, 'Default Value - B&B') AS type,
           CASE WHEN listings.bedroom_limit <> '' THEN bedrooms ELSE 0 END AS bedroom_limit,
           CASE WHEN listings.guest_limit <> '' THEN guests ELSE 0 END AS guest_limit,
           coalesce(expires, DATE '2050-12-30') AS expiration_date,
           coalesce(latitude, 29.95) AS loc_latitude,
           coalesce(longitude, -90.07) AS loc_longitude,
           coalesce(easting, 3650000) AS gis_easting,
           coalesce(northing, 500000) AS gis_northing,
           data_lineage_id,
           file_name,
           address_key
    FROM listings
    WHERE reject_reason IS NULL
)

WITH {{listings}},
repaired AS (
    SELECT row_id,
           reject_reason AS first_reason,
           [CASE WHEN value = '' THEN NULL
                 WHEN regexp_full_match(value, '\+?\d+(\.0+)?') THEN regexp_extract(value, '\d+')
                 ELSE value END
            FOR value IN [trim(bedroom_limit, ' ' || chr(9)), trim(guest_limit, ' ' || chr(9))]] AS limits,
           CASE WHEN name IS NULL AND address IS NULL THEN 'Missing mandatory fields'
                WHEN regexp_matches(limits[1], '[^0-9]') THEN 'Invalid Bedroom Limit'
                WHEN regexp_matches(limits[2], '[^0-9]') THEN 'Invalid Guest Limit'
           END AS final_reason
    FROM listings
    WHERE reject_reason IS NOT NULL
)
SELECT row_id,
       first_reason,
       final_reason,
       CASE WHEN final_reason IS NULL THEN try_cast(coalesce(limits[1], '0') AS INTEGER) END AS bedroom_limit,
       CASE WHEN final_reason IS NULL THEN try_cast(coalesce(limits[2], '0') AS INTEGER) END AS guest_limit
FROM repaired

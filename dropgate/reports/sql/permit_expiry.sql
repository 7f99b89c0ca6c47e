WITH {{listings}},
{{deliveries}},
permits AS (
    SELECT file_name,
           guests,
           expires,
           CASE WHEN reading = 'default' THEN 'unknown'
                WHEN expires < {{today}} THEN 'expired'
                WHEN expires <= {{today}} + 30 THEN 'within_30_days'
                ELSE 'later' END AS status
    FROM listings JOIN deliveries USING (file_name, batch_date)
    WHERE reject_reason IS NULL AND next_date IS NULL
)
SELECT file_name, status, count(*) AS n_listings, coalesce(sum(guests), 0)::BIGINT AS total_guests,
       min(expires) AS earliest_expiration
FROM permits
GROUP BY file_name, status

WITH sightings AS (
    SELECT string_split(object_key, '/')[3] AS date_folder, string_split(object_key, '/')[4] AS file_name,
           size_bytes, NULL AS row_id
    FROM zone_objects
    WHERE regexp_full_match(object_key, 'validated-files/pass/[^/]*/[^/]*\.csv')
    UNION ALL
    SELECT strftime(batch_date, '%d%m%Y'), file_name, NULL, row_id FROM raw_listings
)
SELECT date_folder,
       file_name,
       count(size_bytes) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       count(row_id) AS n_rows,
       CASE WHEN n_rows = 0 THEN 'not_loaded' WHEN n_objects = 0 THEN 'not_stored' ELSE 'ok' END AS status
FROM sightings
GROUP BY date_folder, file_name

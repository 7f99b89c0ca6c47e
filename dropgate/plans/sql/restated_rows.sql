WITH {{file_states}},
first_published AS (
    WITH drop_files AS (SELECT object_key, modified_at, body FROM on_time), {{scanned_listings}}
    SELECT * EXCLUDE (row_id, file_name, address_key), true AS is_old FROM cleansed
),
last_published AS (
    WITH drop_files AS (SELECT object_key, modified_at, body FROM at_last), {{scanned_listings}}
    SELECT * EXCLUDE (row_id, file_name, address_key), false AS is_old FROM cleansed
)
SELECT * EXCLUDE (batch_date, is_old),
       batch_date,
       count(*) FILTER (is_old) AS n_before,
       count(*) FILTER (NOT is_old) AS n_after
FROM (FROM first_published UNION ALL FROM last_published)
GROUP BY ALL
HAVING n_before <> n_after

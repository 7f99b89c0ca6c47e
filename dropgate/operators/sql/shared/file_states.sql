-- From the log of changes to each folder as its own day left it, and as it is at last.
logged AS (
    WITH drop_files AS (FROM drop_versions), {{inventory}}
    SELECT version_id, object_key, modified_at, body, batch_date
    FROM inventory
    WHERE batch_date IS NOT NULL
),
on_time AS (
    FROM logged
    WHERE make_timestamp(epoch_us(modified_at))::DATE <= batch_date
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, version_id DESC) = 1
        AND body IS NOT NULL
),
at_last AS (
    FROM logged
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, version_id DESC) = 1
        AND body IS NOT NULL
),
file_changes AS (
    SELECT object_key,
           batch_date,
           CASE WHEN on_time.body IS NULL THEN 'new'
                WHEN at_last.body IS NULL THEN 'removed'
                ELSE 'rewritten' END AS change,
           on_time.modified_at AS known_modified_at,
           at_last.modified_at
    FROM on_time FULL JOIN at_last USING (object_key, batch_date)
    WHERE on_time.modified_at IS DISTINCT FROM at_last.modified_at
)

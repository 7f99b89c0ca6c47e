WITH stored AS (
    SELECT *, string_split(object_key, '/')[3] AS date_folder
    FROM zone_objects
    WHERE regexp_full_match(object_key, '(?s)validated-files/pass/[^/]*/.*\.csv')
),
sightings AS (
    SELECT *,
           (SELECT max(started_at) FROM job_runs
            WHERE job_runs.bucket = stored.bucket AND job_runs.date_folder = stored.date_folder
              AND validated_prefix = 'validated-files/pass/') AS last_run_at
    FROM stored
)
SELECT bucket, date_folder, last_run_at, count(*) AS n_unseen,
       sum(size_bytes)::BIGINT AS unseen_bytes, min(modified_at) AS waiting_since
FROM sightings
WHERE (modified_at <= last_run_at) IS NOT TRUE
GROUP BY bucket, date_folder, last_run_at

WITH {{listings}},
runs AS (SELECT DISTINCT run_id, bucket, validated_prefix, date_folder, started_at FROM job_runs),
run_files AS (
    SELECT run_id, date_folder, string_split(object_key, '/')[-1] AS file_name
    FROM runs JOIN zone_objects USING (bucket)
    WHERE validated_prefix = 'validated-files/pass/'
      AND object_key = validated_prefix || date_folder || '/' || file_name
      AND ends_with(object_key, '.csv') AND modified_at <= started_at
),
run_counts AS (
    SELECT run_id, count(DISTINCT run_files.file_name) AS n_files,
           count(row_id) - count(reject_reason) AS n_pass, count(reject_reason) AS n_reject
    FROM run_files LEFT JOIN listings
      ON listings.file_name = run_files.file_name AND strftime(batch_date, '%d%m%Y') = date_folder
    GROUP BY run_id
)
SELECT bucket, date_folder, count(*) OVER folder AS n_runs,
       count(*) OVER folder - count(n_files) OVER folder AS n_failed,
       if(n_files IS NULL, NULL, run_id) AS last_run_id, coalesce(n_files, 0) AS n_files,
       coalesce(n_pass, 0) AS n_pass, coalesce(n_reject, 0) AS n_reject
FROM runs LEFT JOIN run_counts USING (run_id)
WINDOW folder AS (PARTITION BY bucket, date_folder)
QUALIFY row_number() OVER (PARTITION BY bucket, date_folder
                           ORDER BY run_counts.n_files IS NULL, started_at DESC, run_id DESC) = 1

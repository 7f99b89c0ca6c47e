WITH {{gate}},
calendar AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM verdicts
),
days AS (
    SELECT batch_date,
           count(object_key) AS n_files,
           list_sort(list(file_name) FILTER (status = 'Pass')) AS accepted
    FROM calendar LEFT JOIN verdicts USING (batch_date)
    GROUP BY batch_date
)
SELECT batch_date,
       strftime(batch_date, '%d%m%Y') AS date_folder,
       if(accepted IS NULL, 'Fail', 'Pass') AS status,
       CASE WHEN n_files = 0 THEN 'No input files'
            WHEN accepted IS NULL THEN 'No files passed validation' END AS reason,
       'validated-files/' || lower(status) || '/' AS validated_prefix,
       coalesce(accepted, []) AS files
FROM days

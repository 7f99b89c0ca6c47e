WITH drop_files AS (
    SELECT object_key, modified_at, body
    FROM drop_versions
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, version_id DESC) = 1
),
{{scanned_listings}},
file_counts AS (
    SELECT batch_date, count(body) AS n_files, count(*) FILTER (status = 'Pass') AS n_accepted
    FROM verdicts
    GROUP BY batch_date
),
row_counts AS (
    SELECT batch_date, count(*) - count(reject_reason) AS n_pass, count(reject_reason) AS n_reject,
           sum(guests) FILTER (reject_reason IS NULL)::BIGINT AS total_guests
    FROM listings
    GROUP BY batch_date
)
SELECT batch_date, if(n_accepted > 0, 'Pass', 'Fail') AS status,
       CASE WHEN n_files = 0 THEN 'No input files'
            WHEN n_accepted = 0 THEN 'No files passed validation' END AS reason,
       n_files, n_accepted, coalesce(n_pass, 0) AS n_pass, coalesce(n_reject, 0) AS n_reject,
       coalesce(total_guests, 0) AS total_guests
FROM file_counts LEFT JOIN row_counts USING (batch_date)

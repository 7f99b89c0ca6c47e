WITH {{scanned_listings}},
file_counts AS (
    SELECT batch_date, count(*) AS n_files, count(*) FILTER (status = 'Pass') AS n_accepted
    FROM verdicts
    GROUP BY batch_date
),
row_counts AS (
    SELECT batch_date, count(*) - count(reject_reason) AS n_pass, count(reject_reason) AS n_reject
    FROM listings
    GROUP BY batch_date
)
SELECT batch_date, if(n_accepted > 0, 'Pass', 'Fail') AS status, n_files, n_accepted,
       coalesce(n_pass, 0) AS n_pass, coalesce(n_reject, 0) AS n_reject
FROM file_counts LEFT JOIN row_counts USING (batch_date)

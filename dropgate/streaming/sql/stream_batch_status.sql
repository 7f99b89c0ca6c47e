WITH {{gate}}
SELECT batch_date,
       max(status) AS status,
       count(*) AS n_files,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       min(modified_at) FILTER (reason IS NULL) AS first_accepted_at,
       max(modified_at) AS last_arrival_at
FROM verdicts
GROUP BY batch_date

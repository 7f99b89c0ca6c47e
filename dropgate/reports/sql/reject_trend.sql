WITH {{listings}},
per_file AS (
    SELECT batch_date, file_name, count(*) AS n, count(reject_reason) AS bad FROM listings GROUP BY ALL
)
SELECT batch_date,
       sum(n)::BIGINT AS n_rows,
       sum(bad)::BIGINT AS n_reject,
       n_reject / n_rows AS reject_rate,
       (SELECT sum(earlier.bad) / sum(earlier.n) FROM per_file AS earlier
        WHERE per_file.batch_date - earlier.batch_date BETWEEN 1 AND 7) AS prior_week_rate,
       first(file_name ORDER BY bad DESC, file_name) FILTER (bad > 0) AS worst_file
FROM per_file
GROUP BY batch_date

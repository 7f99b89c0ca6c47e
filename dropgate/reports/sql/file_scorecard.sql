WITH {{listings}}
SELECT batch_date,
       file_name,
       count(*) AS n_rows,
       count(*) - count(reject_reason) AS n_pass,
       count(*) FILTER (reject_reason = 'Missing mandatory fields') AS n_missing_mandatory,
       count(*) FILTER (reject_reason = 'Invalid Bedroom Limit') AS n_bad_bedroom,
       count(*) FILTER (reject_reason = 'Invalid Guest Limit') AS n_bad_guest,
       count(*) - count(DISTINCT [{{nine_values}}]) AS n_repeats,
       count(reject_reason) / count(*) AS reject_rate,
       rank() OVER (PARTITION BY batch_date ORDER BY count(reject_reason) DESC) AS rank_in_day
FROM listings
GROUP BY batch_date, file_name

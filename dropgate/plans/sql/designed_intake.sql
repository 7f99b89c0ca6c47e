WITH {{strict_records}}
SELECT object_key,
       batch_date,
       left(file_name, -4) || '_pass.csv' AS pass_name,
       left(file_name, -4) || '_fail.csv' AS fail_name,
       count(fields) AS n_records,
       count(fields) - count(reject_reason) AS n_pass,
       count(reject_reason) AS n_reject,
       count(*) FILTER (reject_reason = 'Duplicate record') AS n_duplicate
FROM files LEFT JOIN strict_records USING (object_key)
WHERE is_csv AND text IS NOT NULL
GROUP BY object_key, batch_date, file_name

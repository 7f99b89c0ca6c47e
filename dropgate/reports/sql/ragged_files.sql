WITH {{gate}}
SELECT object_key,
       batch_date,
       count(*) AS n_records,
       count(*) FILTER (len(fields) < 9) AS n_short,
       count(*) FILTER (len(fields) > 9) AS n_long,
       sum(len([field FOR field IN fields[10:] IF field <> '']))::BIGINT AS n_values_lost,
       count(*) FILTER (list_sort({{header_names}}) = {{expected_header}}) AS n_repeated_headers
FROM records JOIN verdicts USING (object_key)
WHERE status = 'Pass' AND number > 1 AND len(fields) > 0
GROUP BY object_key, batch_date
HAVING n_short + n_long + n_repeated_headers > 0

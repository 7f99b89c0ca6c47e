WITH {{listings}},
{{announced}},
published AS (
    SELECT batch_date,
           file_name,
           EXISTS (FROM announced
                   WHERE announced.file_name = cleansed.file_name
                     AND date_folder = strftime(batch_date, '%d%m%Y')) AS stays
    FROM cleansed
)
SELECT batch_date,
       count(*) AS n_before,
       count(*) FILTER (NOT stays) AS n_withdrawn,
       count(*) FILTER (stays) AS n_after,
       count(DISTINCT file_name) FILTER (NOT stays) AS n_files_withdrawn
FROM published
GROUP BY batch_date

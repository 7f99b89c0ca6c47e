WITH {{file_states}},
first_published AS (
    WITH drop_files AS (SELECT object_key, modified_at, body FROM on_time), {{scanned_listings}}
    SELECT batch_date, count(*) AS n_rows FROM cleansed GROUP BY batch_date
),
offered AS (
    WITH drop_files AS (SELECT object_key, modified_at, body FROM at_last), {{scanned_listings}}
    SELECT batch_date, count(*) AS n_rows FROM cleansed GROUP BY batch_date
)
SELECT batch_date,
       coalesce(first_published.n_rows, 0) AS n_pass_before,
       coalesce(offered.n_rows, 0) AS n_pass,
       if(4 * n_pass < 3 * n_pass_before, 'Too many published rows would go', NULL) AS held,
       if(held IS NULL, n_pass, n_pass_before) AS n_published
FROM (SELECT DISTINCT batch_date FROM file_changes)
    LEFT JOIN first_published USING (batch_date)
    LEFT JOIN offered USING (batch_date)

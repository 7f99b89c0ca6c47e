deliveries AS (
    SELECT file_name,
           batch_date,
           count(*) AS n_rows,
           lag(batch_date) OVER (PARTITION BY file_name ORDER BY batch_date) AS previous_date,
           lead(batch_date) OVER (PARTITION BY file_name ORDER BY batch_date) AS next_date
    FROM raw_listings
    GROUP BY file_name, batch_date
)

{{listings}},
strict_listings AS (
    SELECT *,
           CASE WHEN row_id > min(row_id) OVER (PARTITION BY batch_date, file_name, {{nine_values}})
                THEN 'Duplicate record'
                ELSE {{strict_reason}}
           END AS strict_reason
    FROM listings
)

SELECT row_id, batch_date, file_name,
       min(row_id) OVER copies AS kept_row_id,
       count(*) OVER copies AS n_copies,
       'Duplicate record' AS reject_reason
FROM raw_listings
WINDOW copies AS (PARTITION BY batch_date, file_name, {{nine_values}})
QUALIFY row_id > kept_row_id

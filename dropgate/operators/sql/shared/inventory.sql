inventory AS (
    SELECT *,
           string_split(object_key, '/')[-1] AS file_name,
           CASE WHEN regexp_matches(object_key, '^input/\d{8}/') AND object_key[11:14] <> '0000'
                THEN try(make_date(object_key[11:14]::INTEGER, object_key[9:10]::INTEGER,
                                   object_key[7:8]::INTEGER))
           END AS batch_date,
           ends_with(object_key, '.csv') AS is_csv
    FROM drop_files
    WHERE NOT ends_with(object_key, '/')
)

{{gate}},
data_records AS (
    SELECT object_key, number, fields, header_ok, {{named_values}}
    FROM records JOIN verdicts USING (object_key)
    WHERE is_csv AND len(fields) > 0
    QUALIFY number > min(number) OVER (PARTITION BY object_key)
),
strict_records AS (
    SELECT object_key,
           fields,
           CASE WHEN number > min(number) OVER (PARTITION BY object_key, fields) THEN 'Duplicate record'
                WHEN NOT header_ok THEN 'Schema mismatch'
                WHEN len(fields) <> 9 THEN 'Incomplete record - missing fields'
                ELSE {{strict_reason}}
           END AS reject_reason
    FROM data_records
)

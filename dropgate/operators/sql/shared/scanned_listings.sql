{{gate}},
raw_rows AS (
    SELECT object_key, batch_date, file_name, number AS row_id, {{named_values}}
    FROM records JOIN verdicts USING (object_key)
    WHERE status = 'Pass' AND number > 1 AND len(fields) > 0
),
{{cleaning}}

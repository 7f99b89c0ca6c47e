WITH {{gate}}
SELECT object_key, fields, len(fields)::INTEGER AS n_fields
FROM records JOIN files USING (object_key)
WHERE is_csv AND len(fields) > 0

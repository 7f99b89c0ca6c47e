WITH {{strict_records}}
SELECT object_key, fields, reject_reason
FROM strict_records
WHERE reject_reason IS NOT NULL

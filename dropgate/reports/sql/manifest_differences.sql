WITH {{announced}},
expected AS (
    SELECT bucket, date_folder, file_name FROM announced WHERE validated_prefix = 'validated-files/pass/'
),
stored AS (
    SELECT bucket, string_split(object_key, '/')[3] AS date_folder,
           string_split(object_key, '/')[-1] AS file_name
    FROM zone_objects
    WHERE regexp_full_match(object_key, '(?s)validated-files/pass/[^/]*/.*\.csv')
)
SELECT *, 'missing' AS side FROM (FROM expected EXCEPT FROM stored)
UNION ALL
SELECT *, 'extra' FROM (FROM stored EXCEPT FROM expected)

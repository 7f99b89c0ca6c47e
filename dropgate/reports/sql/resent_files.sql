WITH {{inventory}}
SELECT object_key,
       first_value(object_key) OVER uploads AS original_key,
       octet_length(body) AS size_bytes,
       count(*) OVER (PARTITION BY body) AS n_copies,
       file_name = first_value(file_name) OVER uploads AS same_name
FROM inventory
WHERE octet_length(body) > 0
WINDOW uploads AS (PARTITION BY body ORDER BY modified_at, object_key)
QUALIFY object_key <> original_key

WITH {{inventory}}
SELECT object_key, file_name, batch_date, octet_length(body) AS size_bytes, is_csv,
       len(string_split(object_key, '/')) > 3 AS is_nested
FROM inventory

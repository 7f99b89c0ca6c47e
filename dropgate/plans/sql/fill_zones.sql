WITH {{gate}}
SELECT dest_key, lower(status) AS zone, batch_date, object_key AS source_key,
       count(*) OVER (PARTITION BY dest_key) AS n_sources,
       octet_length(body) AS size_bytes, sha256(body) AS sha256
FROM verdicts
QUALIFY object_key = max(object_key) OVER (PARTITION BY dest_key)

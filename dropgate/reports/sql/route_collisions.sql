WITH {{gate}}
SELECT dest_key, count(*) AS n_files, list(object_key ORDER BY object_key) AS object_keys,
       count(DISTINCT body) AS n_bodies, max(object_key) AS surviving_key
FROM verdicts
GROUP BY dest_key
HAVING count(*) > 1

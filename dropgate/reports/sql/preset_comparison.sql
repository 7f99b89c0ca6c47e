WITH {{strict_listings}}
SELECT file_name, coalesce(reject_reason, 'Pass') AS shipped_outcome,
       coalesce(strict_reason, 'Pass') AS designed_outcome, count(*) AS n_rows
FROM strict_listings
GROUP BY ALL

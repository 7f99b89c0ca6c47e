WITH {{strict_listings}}
SELECT batch_date,
       if(count(*) > count(strict_reason), 'Pass', 'Fail') AS status,
       count(*) AS n_rows,
       count(*) - count(strict_reason) AS n_pass,
       count(strict_reason) AS n_reject
FROM strict_listings
GROUP BY batch_date

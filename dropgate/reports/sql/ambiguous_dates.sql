WITH {{listings}}
SELECT batch_date,
       file_name,
       count(*) FILTER (by_day IS NOT NULL AND by_month IS NULL) AS n_day_only,
       count(*) FILTER (by_day IS NULL AND by_month IS NOT NULL) AS n_month_only,
       count(*) FILTER (by_day <> by_month) AS n_ambiguous,
       CASE WHEN n_day_only > n_month_only THEN 'day_first'
            WHEN n_day_only < n_month_only THEN 'month_first' ELSE 'unknown' END AS likely_order,
       CASE likely_order
            WHEN 'day_first' THEN count(*) FILTER (by_day <> by_month AND reading = 'month_first_12h')
            WHEN 'month_first' THEN count(*) FILTER (by_day <> by_month AND reading = 'day_first')
            ELSE 0 END AS n_misread
FROM listings
WHERE has_date_shape
GROUP BY batch_date, file_name

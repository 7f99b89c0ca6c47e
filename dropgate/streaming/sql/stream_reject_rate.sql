WITH {{listings}},
memberships AS (
    SELECT reject_reason,
           to_timestamp((floor(epoch_us(landed_at) / 21600e6) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM listings
)
SELECT window_start,
       window_start + INTERVAL 24 HOURS AS window_end,
       count(*) AS n_rows,
       count(reject_reason) AS n_reject,
       n_reject / n_rows AS reject_rate,
       n_reject * 10 > n_rows AS alert
FROM memberships
GROUP BY window_start

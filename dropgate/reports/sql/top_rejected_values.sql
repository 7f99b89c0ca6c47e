WITH {{listings}},
tally AS (
    SELECT file_name,
           reject_reason,
           if(reject_reason = 'Invalid Bedroom Limit', bedroom_limit, guest_limit) AS bad_value,
           count(*) AS n_rows,
           min(batch_date) AS first_date,
           max(batch_date) AS last_date
    FROM listings
    WHERE reject_reason LIKE 'Invalid%'
    GROUP BY ALL
)
SELECT file_name,
       reject_reason,
       (row_number() OVER (PARTITION BY file_name, reject_reason ORDER BY n_rows DESC, bad_value))::INTEGER
           AS position,
       bad_value, n_rows, first_date, last_date
FROM tally
QUALIFY position <= 5

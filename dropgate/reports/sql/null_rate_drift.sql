WITH {{deliveries}},
cells AS (
    SELECT batch_date, file_name, unnest(string_split('{{nine_values}}', ', ')) AS column_name,
           unnest([{{nine_values}}]) AS value
    FROM raw_listings
),
shares AS (
    SELECT batch_date, file_name, column_name, count(*) AS n, count(*) - count(value) AS nulls
    FROM cells
    GROUP BY ALL
)
SELECT now.batch_date, now.file_name, now.column_name, previous_date,
       now.nulls / now.n AS null_share, earlier.nulls / earlier.n AS previous_share
FROM shares AS now
JOIN deliveries USING (batch_date, file_name)
JOIN shares AS earlier
  ON earlier.file_name = now.file_name AND earlier.column_name = now.column_name
 AND earlier.batch_date = previous_date
WHERE now.n >= 10 AND earlier.n >= 10
  AND 2 * abs(now.nulls * earlier.n - earlier.nulls * now.n) >= now.n * earlier.n

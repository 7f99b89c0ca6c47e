WITH marked AS (
    SELECT *,
           epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER (PARTITION BY bucket ORDER BY modified_at)
               > 30 * 60e6 AS starts_burst
    FROM zone_objects
    WHERE starts_with(object_key, 'validated-files/pass/') AND ends_with(object_key, '.csv')
),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY bucket ORDER BY modified_at) AS burst
    FROM marked
)
SELECT bucket, min(modified_at) AS first_at, max(modified_at) AS last_at, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY bucket, burst

WITH {{listings}},
observations AS (
    SELECT *, (type, bedroom_limit, guest_limit, expiration_date) AS state
    FROM cleansed
    WHERE address_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY file_name, address_key, batch_date)
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY file_name, address_key ORDER BY batch_date)
                  AS is_change
    FROM observations
),
numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER (PARTITION BY file_name, address_key ORDER BY batch_date))::INTEGER
                  AS version
    FROM changes
)
SELECT file_name,
       address_key,
       version,
       min(batch_date) AS valid_from,
       lead(min(batch_date)) OVER (PARTITION BY file_name, address_key ORDER BY version) AS valid_to,
       type, bedroom_limit, guest_limit, expiration_date,
       count(*) AS n_observations
FROM numbered
GROUP BY file_name, address_key, version, type, bedroom_limit, guest_limit, expiration_date

WITH {{listings}},
{{deliveries}},
observations AS (
    SELECT file_name, batch_date, address_key,
           [name, type, bedroom_limit, guest_limit, expiration_date, location, x, y] AS state
    FROM listings
    WHERE address_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY file_name, address_key, batch_date)
),
carried AS (
    SELECT file_name, next_date AS batch_date, address_key, state AS old_state
    FROM observations JOIN deliveries USING (file_name, batch_date)
),
compared AS (FROM observations FULL JOIN carried USING (file_name, batch_date, address_key))
SELECT file_name,
       batch_date,
       address_key,
       previous_date,
       CASE WHEN old_state IS NULL THEN 'added' WHEN state IS NULL THEN 'removed' ELSE 'changed' END AS change,
       list_filter(['name', 'type', 'bedroom_limit', 'guest_limit', 'expiration_date', 'location', 'x', 'y'],
                   lambda column_name, i: change = 'changed' AND state[i] IS DISTINCT FROM old_state[i])
           AS changed_columns
FROM compared JOIN deliveries USING (file_name, batch_date)
WHERE previous_date IS NOT NULL AND state IS DISTINCT FROM old_state

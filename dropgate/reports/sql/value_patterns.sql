WITH cells AS (
    UNPIVOT raw_listings ON bedroom_limit, guest_limit, expiration_date, location, x, y
    INTO NAME column_name VALUE value
)
SELECT column_name,
       regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS pattern,
       count(*) AS n_rows,
       count(DISTINCT file_name) AS n_senders,
       min(value) AS example
FROM cells
GROUP BY ALL

WITH {{listings}},
{{deliveries}},
claims AS (
    SELECT address_key, bedrooms, guests
    FROM listings JOIN deliveries USING (file_name, batch_date)
    WHERE reject_reason IS NULL AND next_date IS NULL AND address_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY file_name, address_key)
)
SELECT address_key, count(*) AS n_senders, min(bedrooms) AS min_bedrooms, max(bedrooms) AS max_bedrooms,
       min(guests) AS min_guests, max(guests) AS max_guests
FROM claims
GROUP BY address_key
HAVING count(DISTINCT bedrooms) > 1 OR count(DISTINCT guests) > 1

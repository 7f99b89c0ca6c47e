WITH {{listings}},
arrivals AS (SELECT row_id, landed_at FROM raw_listings)
SELECT address_key, row_id, name, type, bedroom_limit, guest_limit, expiration_date, data_lineage_id,
       min(batch_date) OVER (PARTITION BY address_key) AS first_seen,
       max(batch_date) OVER (PARTITION BY address_key) AS last_seen
FROM cleansed JOIN arrivals USING (row_id)
WHERE address_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY address_key ORDER BY batch_date DESC, landed_at DESC, row_id DESC) = 1

WITH {{listings}},
{{deliveries}},
calendar AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS day
    FROM raw_listings
),
in_force AS (
    SELECT day, file_name, max(batch_date) AS batch_date
    FROM calendar JOIN deliveries ON batch_date <= day
    GROUP BY day, file_name
)
SELECT day,
       lower(trim(type, ' ')) AS type_key,
       count(*) AS n_listings,
       coalesce(sum(bedroom_limit), 0)::BIGINT AS total_bedrooms,
       coalesce(sum(guest_limit), 0)::BIGINT AS total_guests
FROM in_force JOIN cleansed USING (file_name, batch_date)
WHERE expiration_date >= day
GROUP BY ALL

WITH {{listings}},
cells AS (
    SELECT row_id, address_key, batch_date,
           type IS NULL OR bedroom_limit IS NULL OR guest_limit IS NULL AS has_gap,
           unnest([1, 2, 3]) AS slot, unnest([type, bedroom_limit, guest_limit]) AS value
    FROM listings
    WHERE reject_reason IS NULL AND address_key IS NOT NULL
),
filled AS (
    SELECT gap.row_id, gap.address_key, gap.slot, gap.value AS own, known.value AS found
    FROM cells AS gap
    LEFT JOIN cells AS known
      ON known.address_key = gap.address_key AND known.slot = gap.slot AND known.batch_date < gap.batch_date
     AND gap.value IS NULL AND known.value IS NOT NULL
    WHERE gap.has_gap
    QUALIFY row_number() OVER (
        PARTITION BY gap.row_id, gap.slot ORDER BY known.batch_date DESC, known.row_id DESC) = 1
),
gathered AS (
    SELECT row_id, address_key, list(coalesce(own, found) ORDER BY slot) AS texts, count(found) AS n_found
    FROM filled
    GROUP BY ALL
)
SELECT row_id,
       address_key,
       coalesce(texts[1], 'Default Value - B&B') AS type,
       try_cast(concat('0', texts[2]) AS INTEGER) AS bedroom_limit,
       try_cast(concat('0', texts[3]) AS INTEGER) AS guest_limit,
       n_found::INTEGER AS n_filled
FROM gathered

WITH {{listings}},
addresses AS (
    SELECT floor(easting / 1000)::INTEGER AS cell_x, floor(northing / 1000)::INTEGER AS cell_y
    FROM listings
    WHERE reject_reason IS NULL AND address_key IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY batch_date DESC, row_id DESC) = 1
),
cells AS (SELECT cell_x, cell_y, count(*) AS n_addresses FROM addresses GROUP BY ALL)
SELECT own.*, sum(near.n_addresses)::BIGINT AS n_around
FROM cells AS own
JOIN cells AS near
  ON near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
 AND near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
GROUP BY ALL

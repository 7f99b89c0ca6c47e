WITH {{listings}},
addresses AS (
    SELECT address_key, easting::DOUBLE AS x, northing::DOUBLE AS y
    FROM listings
    WHERE address_key IS NOT NULL AND easting > 0 AND northing > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY address_key)
),
neighbors AS (
    SELECT a.address_key AS address_a,
           b.address_key AS address_b,
           sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance,
           list_distinct(string_split(address_a || address_b, '')) AS alphabet
    FROM addresses AS a
    JOIN addresses AS b ON b.x BETWEEN a.x - 25 AND a.x + 25
    WHERE a.address_key < b.address_key AND distance <= 25
)
-- levenshtein counts bytes, so each pair is first rewritten with one byte per code point.
SELECT address_a,
       address_b,
       levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(address_a, '')], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(address_b, '')], '')
       )::INTEGER AS edit_distance,
       distance
FROM neighbors
WHERE edit_distance <= 2

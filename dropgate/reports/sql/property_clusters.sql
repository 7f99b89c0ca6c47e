WITH RECURSIVE {{listings}},
sightings AS (
    SELECT DISTINCT address_key, easting, northing
    FROM listings
    WHERE address_key IS NOT NULL AND easting > 0 AND northing > 0
),
links AS (
    SELECT DISTINCT a.address_key AS one, b.address_key AS other
    FROM sightings AS a JOIN sightings AS b USING (easting, northing)
),
reached AS (
    SELECT DISTINCT address_key, address_key AS member FROM listings WHERE address_key IS NOT NULL
    UNION
    SELECT address_key, other FROM reached JOIN links ON one = member
)
SELECT address_key, min(member) AS cluster_key, count(*) AS cluster_size
FROM reached
GROUP BY address_key

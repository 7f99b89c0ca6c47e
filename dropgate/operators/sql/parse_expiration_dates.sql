WITH {{listings}}
SELECT row_id, coalesce(expires, DATE '2050-12-30') AS expiration_date, reading
FROM listings

WITH {{listings}}
SELECT row_id, clean_name AS name, coalesce(address, clean_name) AS address,
       coalesce(type, 'Default Value - B&B') AS type
FROM listings

WITH {{scanned_listings}}
SELECT * EXCLUDE (row_id, file_name, address_key)
FROM cleansed
WHERE batch_date = (SELECT max(batch_date) FROM files)

WITH {{scanned_listings}}
SELECT * EXCLUDE (row_id, batch_date, file_name, address_key),
       strftime(batch_date, '%d%m%Y') AS date_folder
FROM cleansed

WITH {{listings}}
SELECT * EXCLUDE (file_name, address_key)
FROM cleansed

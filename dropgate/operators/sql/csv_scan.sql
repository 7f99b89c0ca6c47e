WITH {{scanned_listings}}
SELECT object_key, batch_date, data_lineage_id, {{nine_values}}
FROM listings

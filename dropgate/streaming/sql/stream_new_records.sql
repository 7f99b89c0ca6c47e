SELECT DISTINCT file_name, {{nine_values}}
FROM raw_listings

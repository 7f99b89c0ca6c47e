(SELECT max(batch_date) FROM raw_listings)

SELECT batch_date,
       name IS NULL AND address IS NULL AS missing_mandatory,
       coalesce(regexp_matches(bedroom_limit, '[^0-9]'), false) AS bad_bedroom,
       coalesce(regexp_matches(guest_limit, '[^0-9]'), false) AS bad_guest,
       count(*) AS n_rows,
       count(DISTINCT file_name) AS n_files
FROM raw_listings
GROUP BY ALL

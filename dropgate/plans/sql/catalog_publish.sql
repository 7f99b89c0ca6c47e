WITH {{listings}}
SELECT batch_date,
       type,
       count(*) AS n_listings,
       count(DISTINCT data_lineage_id) AS n_sources,
       coalesce(sum(bedroom_limit), 0)::BIGINT AS total_bedrooms,
       coalesce(sum(guest_limit), 0)::BIGINT AS total_guests
FROM cleansed
GROUP BY batch_date, type

WITH {{scanned_listings}}
SELECT batch_date, data_lineage_id, count(*) AS n_pass,
       coalesce(sum(guest_limit), 0)::BIGINT AS total_guests
FROM cleansed
GROUP BY batch_date, data_lineage_id

WITH {{gate}},
delays AS (SELECT *, make_timestamp(epoch_us(modified_at))::DATE - batch_date AS delay FROM verdicts)
SELECT batch_date,
       count(*) AS n_files,
       count(*) FILTER (delay > 0) AS n_late,
       count(*) FILTER (delay > 0 AND reason IS NULL) AS n_late_accepted,
       coalesce(sum(n_data_records) FILTER (delay > 0 AND reason IS NULL), 0)::BIGINT AS n_late_records,
       greatest(max(delay), 0)::INTEGER AS max_days_late,
       n_late_accepted > 0 AS needs_rebuild
FROM delays
GROUP BY batch_date

WITH {{deliveries}}
SELECT file_name,
       count(*) AS n_deliveries,
       max(batch_date) AS last_date,
       median(batch_date - previous_date)::DOUBLE AS median_gap,
       max(batch_date - previous_date)::INTEGER AS longest_gap,
       ({{today}} - max(batch_date))::INTEGER AS days_silent,
       coalesce({{today}} - max(batch_date) > 2 * median_gap, false) AS overdue
FROM deliveries
GROUP BY file_name

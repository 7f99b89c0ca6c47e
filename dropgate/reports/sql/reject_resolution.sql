WITH {{listings}}
SELECT bad.row_id,
       bad.file_name,
       bad.batch_date,
       bad.address_key,
       fix.row_id AS fixed_row_id,
       fix.batch_date AS fixed_date,
       (coalesce(fix.batch_date, {{today}}) - bad.batch_date)::INTEGER AS days_open
FROM listings AS bad
LEFT JOIN cleansed AS fix
  ON fix.file_name = bad.file_name AND fix.address_key = bad.address_key AND fix.batch_date > bad.batch_date
WHERE bad.reject_reason IS NOT NULL AND bad.address_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bad.row_id ORDER BY fix.batch_date, fix.row_id) = 1

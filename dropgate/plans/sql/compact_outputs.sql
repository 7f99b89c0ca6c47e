WITH {{listings}}
SELECT date_trunc('month', batch_date)::DATE AS month,
       count(*) AS n_rows,
       count(DISTINCT batch_date) AS n_days,
       count(*) FILTER (name IS NULL) AS n_null_names,
       count(*) FILTER (name = '') AS n_empty_names,
       coalesce(sum(length(name)), 0)::BIGINT AS name_chars,
       coalesce(sum(guest_limit), 0)::BIGINT AS total_guests,
       min(expiration_date) AS earliest_expiration,
       max(expiration_date) AS latest_expiration
FROM cleansed
GROUP BY month

WITH {{listings}},
judged AS (
    SELECT *, count(by_day) OVER file - count(by_month) OVER file AS day_first_lead
    FROM listings
    WINDOW file AS (PARTITION BY batch_date, file_name)
)
SELECT row_id,
       batch_date,
       file_name,
       expiration_date AS as_sent,
       coalesce(expires, DATE '2050-12-30') AS published_date,
       CASE WHEN day_first_lead > 0 THEN by_day WHEN day_first_lead < 0 THEN by_month END
           AS corrected_date
FROM judged
WHERE reject_reason IS NULL AND published_date <> corrected_date

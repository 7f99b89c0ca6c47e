WITH {{listings}}
SELECT row_id, batch_date, {{nine_values}}, reject_reason
FROM listings
WHERE reject_reason IS NOT NULL

WITH {{scanned_listings}},
places AS (
    SELECT object_key, number AS row_id, header,
           count(*) FILTER (len(fields) > 0) OVER earlier AS record_no,
           1 + sum(len(string_split(line, chr(10))) - 1) OVER earlier AS line_no
    FROM numbered_lines JOIN records USING (object_key, number) JOIN headers USING (object_key)
    WINDOW earlier AS (PARTITION BY object_key ORDER BY number
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT object_key, record_no, line_no::BIGINT AS line_no, batch_date, file_name, reject_reason,
       list_position(header, lower(replace(reject_reason, 'Invalid ', ''))) AS field_no,
       CASE reject_reason WHEN 'Invalid Bedroom Limit' THEN bedroom_limit
                          WHEN 'Invalid Guest Limit' THEN guest_limit END AS bad_value
FROM listings JOIN places USING (object_key, row_id)
WHERE reject_reason IS NOT NULL

WITH {{strict_records}},
sources AS (
    SELECT *, object_key[7:15] || left(file_name, -4) AS stem
    FROM verdicts
    WHERE status = 'Pass'
    QUALIFY object_key = max(object_key) OVER (PARTITION BY dest_key)
),
totals AS (
    SELECT batch_date, dest_key, stem,
           count(*) - count(reject_reason) AS n_pass,
           count(reject_reason) AS n_reject,
           sum(try_cast(regexp_replace(fields[list_position(header, 'guest limit')],
                                       '{{space}}', '', 'g') AS INTEGER))
               FILTER (reject_reason IS NULL) AS guests
    FROM sources JOIN strict_records USING (object_key)
    GROUP BY ALL
)
SELECT 'glue-job/output/' || stem || '_pass.csv' AS output_key, 'pass' AS side, batch_date,
       dest_key AS source_key, n_pass AS n_records, coalesce(guests, 0)::BIGINT AS total_guests
FROM totals
UNION ALL
SELECT 'glue-job/reject/' || stem || '_fail.csv', 'fail', batch_date, dest_key, n_reject, NULL
FROM totals

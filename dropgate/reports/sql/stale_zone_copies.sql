-- Each upload is judged as a file of its own, in a subfolder named after its version.
WITH drop_files AS (
    SELECT object_key[:15] || version_id || '/' || object_key[16:] AS object_key,
           object_key AS file_key, version_id, modified_at, body
    FROM drop_versions
    WHERE body IS NOT NULL AND length(object_key) > 15
),
{{gate}},
uploads AS (
    SELECT *,
           lead(modified_at) OVER history AS stale_since,
           last({version_id: version_id, status: status, reason: reason}) OVER history AS latest
    FROM verdicts
    WINDOW history AS (PARTITION BY file_key ORDER BY modified_at, version_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY row_number() OVER (PARTITION BY dest_key ORDER BY modified_at DESC, version_id DESC) = 1
)
SELECT dest_key, lower(status) AS zone, batch_date, file_key AS object_key, version_id,
       octet_length(body) AS size_bytes, latest.version_id AS latest_version_id,
       latest.reason AS latest_reason, stale_since
FROM uploads
WHERE status <> latest.status

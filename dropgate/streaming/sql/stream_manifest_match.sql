WITH {{announced}}
SELECT run_id,
       file_name,
       CASE WHEN modified_at <= started_at THEN 'present'
            WHEN modified_at > started_at THEN 'late' ELSE 'missing' END AS status,
       modified_at,
       size_bytes
FROM announced LEFT JOIN zone_objects
  ON zone_objects.bucket = announced.bucket
 AND object_key = validated_prefix || date_folder || '/' || file_name
 AND modified_at BETWEEN started_at - INTERVAL 24 HOURS AND started_at + INTERVAL 1 HOUR

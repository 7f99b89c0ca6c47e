WITH {{gate}}
SELECT object_key, batch_date, object_key[7:14] AS date_folder,
       'validated-files/pass/' AS validated_prefix, file_name
FROM verdicts
WHERE status = 'Pass'

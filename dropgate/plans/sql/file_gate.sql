WITH {{gate}}
SELECT object_key, batch_date, status, reason, dest_key
FROM verdicts

WITH {{gate}}
SELECT object_key,
       is_csv AS extension_ok,
       text IS NOT NULL AS encoding_ok,
       CASE WHEN encoding_ok THEN verdicts.n_records END AS n_records,
       CASE WHEN encoding_ok THEN verdicts.n_records >= 2 END AS min_rows_ok,
       CASE WHEN encoding_ok THEN header_ok END AS header_ok,
       CASE WHEN list_sort([n FOR n IN header IF n IN ('name', 'address')]) = ['address', 'name']
            THEN n_usable END AS n_usable
FROM verdicts

WITH {{gate}}
SELECT object_key,
       len(header)::INTEGER AS n_columns,
       [n FOR n IN {{expected_header}} IF NOT list_contains(header, n)] AS missing,
       list_sort(list_distinct([n FOR n IN header IF NOT list_contains({{expected_header}}, n)]))
           AS unexpected,
       list_sort(list_distinct([n FOR n IN header IF len([m FOR m IN header IF m = n]) > 1])) AS repeated
FROM verdicts
WHERE reason = 'Header mismatch'

WITH {{gate}}
SELECT object_key,
       file_name,
       lag(object_key) OVER sender AS previous_key,
       if(list_sort(header) = list_sort(lag(header) OVER sender), 'reordered', 'changed') AS change,
       header AS layout,
       lag(header) OVER sender AS previous_layout
FROM verdicts
WHERE reason IS NULL OR reason IN ('Header mismatch', 'Missing mandatory fields')
WINDOW sender AS (PARTITION BY file_name ORDER BY batch_date, object_key)
QUALIFY previous_key IS NOT NULL AND layout <> previous_layout

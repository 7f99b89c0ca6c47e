-- From files with their text to records (empty lines included), checks and verdicts.
lines AS (
    SELECT object_key,
           list_filter(regexp_extract_all(text, '{{field}}(?:,{{field}})*(?:\r\n|\r|\n|$)'),
                       lambda line: line <> '') AS lines
    FROM files
),
numbered_lines AS (
    SELECT object_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM lines
),
records AS (
    SELECT object_key,
           number,
           CASE WHEN line IN (chr(10), chr(13), chr(13) || chr(10)) THEN []::VARCHAR[]
                ELSE [CASE WHEN starts_with(field, '"')
                           THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                           ELSE field END
                      FOR field IN regexp_extract_all(',' || line, ',({{field}})', 1)]
           END AS fields
    FROM numbered_lines
),
headers AS (
    SELECT object_key, {{header_names}} AS header
    FROM records
    WHERE number = 1
),
tallies AS (
    SELECT object_key,
           count(*) AS n_records,
           count(*) FILTER (number > 1 AND len(fields) > 0) AS n_data_records,
           count(*) FILTER (
               number > 1 AND regexp_matches(
                   fields[list_position(header, 'name')] || fields[list_position(header, 'address')],
                   '{{visible}}')
           ) AS n_usable
    FROM records JOIN headers USING (object_key)
    GROUP BY object_key
),
verdicts AS (
    SELECT files.*,
           header,
           n_usable,
           coalesce(tallies.n_records, 0) AS n_records,
           coalesce(tallies.n_data_records, 0) AS n_data_records,
           coalesce(list_sort(header) = {{expected_header}}, false) AS header_ok,
           CASE WHEN NOT is_csv THEN 'Invalid file format'
                WHEN text IS NULL THEN 'Invalid encoding'
                WHEN coalesce(tallies.n_records, 0) < 2 THEN 'Empty file or no data rows'
                WHEN NOT header_ok THEN 'Header mismatch'
                WHEN n_usable = 0 THEN 'Missing mandatory fields'
           END AS reason,
           if(reason IS NULL, 'Pass', 'Fail') AS status,
           'validated-files/' || lower(status) || '/' || files.object_key[7:15] || file_name AS dest_key
    FROM files LEFT JOIN headers USING (object_key) LEFT JOIN tallies USING (object_key)
)

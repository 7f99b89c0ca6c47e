WITH {{inventory}},
refused AS (
    SELECT *,
           CASE hex(body)[1:4] WHEN 'FFFE' THEN 'UTF-16LE' WHEN 'FEFF' THEN 'UTF-16BE'
                ELSE 'ISO-8859-1' END AS encoding,
           CASE encoding WHEN 'UTF-16LE' THEN regexp_replace(hex(body), '(..)(..)', '\2\1', 'g')
                WHEN 'UTF-16BE' THEN hex(body)
                ELSE 'FEFF' || regexp_replace(hex(body), '(..)', '00\1', 'g') END AS units
    FROM inventory
    WHERE batch_date IS NOT NULL AND is_csv AND try(decode(body)) IS NULL
),
files AS (
    SELECT *,
           CASE WHEN regexp_full_match(units, '(D[89AB]..D[C-F]..|[^D]...|D[0-7]..)*') THEN
               regexp_replace(array_to_string(
                   [chr(CASE WHEN length(code) = 4 THEN ('0x' || code)::INTEGER
                             ELSE 65536 + (('0x' || code[1:4])::INTEGER - 55296) * 1024
                                        + (('0x' || code[5:8])::INTEGER - 56320) END)
                    FOR code IN regexp_extract_all(units, 'D[89AB]......|....')], ''),
                   '^\x{FEFF}\x{FEFF}?', '')
           END AS text
    FROM refused
),
{{checks}}
SELECT object_key,
       encoding,
       status,
       reason,
       CASE WHEN reason IS NULL THEN n_data_records END AS n_records,
       CASE WHEN reason IS NULL THEN strlen(text) END AS utf8_bytes
FROM verdicts

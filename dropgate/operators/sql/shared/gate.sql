{{inventory}},
files AS (
    SELECT *, regexp_replace(try(decode(body)), '^\x{FEFF}', '') AS text
    FROM inventory
    WHERE batch_date IS NOT NULL
),
{{checks}}

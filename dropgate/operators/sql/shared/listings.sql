raw_rows AS (FROM raw_listings),
{{cleaning}}

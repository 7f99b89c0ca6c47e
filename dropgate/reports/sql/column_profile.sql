WITH names AS (SELECT unnest(string_split('{{nine_values}}', ', ')) AS column_name),
cells AS (
    SELECT row_id, unnest(string_split('{{nine_values}}', ', ')) AS column_name,
           unnest([{{nine_values}}]) AS value
    FROM raw_listings
),
tops AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name,
       count(row_id) AS n_rows,
       count(row_id) - count(value) AS n_null,
       count(*) FILTER (NOT regexp_matches(value, '{{visible}}')) AS n_blank,
       count(DISTINCT value) AS n_distinct,
       min(length(value))::INTEGER AS min_length,
       max(length(value))::INTEGER AS max_length,
       min(top_value) AS top_value,
       coalesce(min(top_count), 0) AS top_count
FROM names LEFT JOIN cells USING (column_name) LEFT JOIN tops USING (column_name)
GROUP BY column_name

WITH {{announced}},
runs AS (SELECT DISTINCT * FROM job_runs),
expected AS (SELECT run_id, list(file_name ORDER BY file_name) AS names FROM announced GROUP BY run_id),
actual AS (
    SELECT run_id, list_sort(list(DISTINCT string_split(object_key, '/')[-1])) AS names
    FROM runs JOIN zone_objects USING (bucket)
    WHERE starts_with(object_key, validated_prefix || date_folder || '/')
      AND ends_with(object_key, '.csv') AND modified_at <= started_at
    GROUP BY run_id
),
sides AS (
    SELECT run_id, coalesce(expected.names, []) AS wanted, coalesce(actual.names, []) AS found
    FROM runs LEFT JOIN expected USING (run_id) LEFT JOIN actual USING (run_id)
)
SELECT run_id,
       if(len(found) = 0, 'Fail', 'Pass') AS status,
       len(wanted) AS expected_count,
       len(found) AS actual_count,
       [n FOR n IN wanted IF NOT list_contains(found, n)] AS missing,
       [n FOR n IN found IF NOT list_contains(wanted, n)] AS extra
FROM sides

manifest_entries AS (SELECT *, unnest(string_split(files, ',')) AS entry FROM job_runs),
announced AS (
    SELECT DISTINCT * EXCLUDE (files, entry),
           regexp_replace(entry, '^{{space}}+|{{space}}+$', '', 'g') AS file_name
    FROM manifest_entries
    WHERE file_name <> ''
)

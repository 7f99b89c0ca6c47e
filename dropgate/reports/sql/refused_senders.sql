WITH {{gate}},
senders AS (
    SELECT file_name,
           count(*) AS n_files,
           count(reason) AS n_refused,
           string_split(string_agg(status[1], '' ORDER BY batch_date, modified_at, object_key), 'P')
               AS streaks,
           max(batch_date) FILTER (reason IS NULL) AS last_pass_date
    FROM verdicts
    GROUP BY file_name
),
top_reasons AS (
    SELECT file_name, reason AS top_reason
    FROM verdicts
    WHERE reason IS NOT NULL
    GROUP BY file_name, reason
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, reason) = 1
)
SELECT file_name, n_files, n_refused, top_reason,
       list_max([length(streak) FOR streak IN streaks]) AS longest_streak,
       length(streaks[-1]) AS current_streak,
       last_pass_date
FROM senders JOIN top_reasons USING (file_name)

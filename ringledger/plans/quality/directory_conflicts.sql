-- uses: coded_events
WITH listed AS (
    SELECT call_center, upper(rtrim(agent_id, ' ')) AS login,
           count(*) AS entries,
           count(DISTINCT full_name) + max(CAST(full_name IS NULL AS INT)) AS names
    FROM dialer_users
    GROUP BY 1, 2
), worked AS (
    SELECT call_center, login, count(*) AS events, count(DISTINCT log_date) AS day_count
    FROM coded_events
    GROUP BY 1, 2
)
SELECT call_center, login AS agent_id,
       CASE WHEN entries IS NULL THEN 'missing' WHEN names > 1 THEN 'several_names'
            ELSE 'repeated' END AS problem,
       coalesce(entries, 0) AS directory_rows,
       coalesce(names, 0) AS distinct_names,
       coalesce(events, 0) AS log_rows,
       coalesce(day_count, 0) AS days_affected
FROM listed
FULL JOIN worked USING (call_center, login)
WHERE login IS NOT NULL AND (entries IS NULL OR entries > 1)

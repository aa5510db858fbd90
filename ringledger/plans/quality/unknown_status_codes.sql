-- uses: status_flags
SELECT call_center, status,
       count(*) FILTER (is_call) AS call_rows,
       count(*) FILTER (NOT is_call) AS event_rows,
       min(seen) AS first_seen,
       max(seen) AS last_seen
FROM (
    SELECT call_center, upper(rtrim(status, ' ')) AS status, call_date AS seen, true AS is_call
    FROM call_log
    UNION ALL
    SELECT call_center, upper(rtrim(status, ' ')), event_time, false FROM agent_log
)
ANTI JOIN status_flags USING (call_center, status)
WHERE status IS NOT NULL
GROUP BY ALL

SELECT *
FROM (
    SELECT 'call_log' AS log_name, call_center, agent_id, call_date AS logged_at, status
    FROM call_log
    UNION ALL
    SELECT 'agent_log', call_center, agent_id, event_time, status FROM agent_log
)
WHERE CAST(logged_at AS DATE) = DATE '2024-01-15'

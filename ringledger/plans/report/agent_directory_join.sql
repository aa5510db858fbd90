-- uses: coded_events
SELECT call_center, login AS agent_id, full_name, event_id, event_time
FROM coded_events
JOIN (
    SELECT DISTINCT call_center, upper(rtrim(agent_id, ' ')) AS login, full_name FROM dialer_users
) USING (call_center, login)

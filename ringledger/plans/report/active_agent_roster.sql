-- uses: agent_directory_join
SELECT DISTINCT call_center, agent_id, CAST(event_time AS DATE) AS log_date, full_name
FROM agent_directory_join
WHERE event_time IS NOT NULL

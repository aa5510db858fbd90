-- uses: coded_events
SELECT call_center, login AS agent_id, log_date,
       count(*) FILTER (code = 'A') AS answering_machine_calls
FROM coded_events
WHERE login IS NOT NULL AND log_date IS NOT NULL
GROUP BY 1, 2, 3

-- uses: dated_calls, work_spans
WITH waits AS (
    SELECT *, unnest(generate_series(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS hour_of
    FROM (
        SELECT call_center, login, campaign_id,
               event_time + to_seconds(paused) AS begins,
               event_time + to_seconds(paused + waited) AS ends
        FROM work_spans
    )
)
SELECT c.call_center, call_id, call_date,
       count(DISTINCT w.login) AS waiting_agents,
       count(DISTINCT w.login) FILTER (w.campaign_id = c.campaign_id) AS same_campaign_agents
FROM dated_calls c
LEFT JOIN waits w ON w.call_center = c.call_center AND hour_of = date_trunc('hour', call_date)
      AND begins <= call_date AND call_date < ends
WHERE code = 'DROP'
GROUP BY 1, 2, 3

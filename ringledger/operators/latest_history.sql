-- The last stored row of each site, agent and day, under the folded login.
SELECT * REPLACE (upper(rtrim(agent_id, ' ')) AS agent_id)
FROM report_history
WHERE id IN (
    SELECT max(id)
    FROM report_history
    WHERE call_center IS NOT NULL AND agent_id IS NOT NULL
    GROUP BY call_center, upper(rtrim(agent_id, ' ')), log_date
)

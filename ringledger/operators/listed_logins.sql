-- Each listed login once, with its smallest name and team.
SELECT call_center,
       upper(rtrim(agent_id, ' ')) AS login,
       min(full_name) AS full_name,
       min(user_group) AS user_group
FROM dialer_users
WHERE agent_id IS NOT NULL
GROUP BY ALL

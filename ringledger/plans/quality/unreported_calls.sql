-- uses: coded_calls, coded_events, listed_logins
SELECT c.call_center, c.log_date,
       CASE WHEN c.call_date IS NULL THEN 'no_time'
            WHEN c.agent_id IS NULL THEN 'no_agent'
            WHEN l.login IS NULL THEN 'not_in_directory'
            WHEN w.login IS NULL THEN 'no_agent_activity'
            ELSE 'reported' END AS fate,
       count(*) AS calls,
       count(*) FILTER (code = 'DROP') AS drop_calls
FROM coded_calls c
LEFT JOIN listed_logins l ON l.call_center = c.call_center AND l.login = c.login
LEFT JOIN (SELECT DISTINCT call_center, login, log_date FROM coded_events) w
       ON w.call_center = c.call_center AND w.login = c.login AND w.log_date = c.log_date
GROUP BY 1, 2, 3

-- uses: coded_events, listed_logins
SELECT *, count(*) AS copies
FROM (
    SELECT e.call_center, event_id, agent_id, event_time,
           concat_ws(',',
               CASE WHEN least(talk_sec, wait_sec, pause_sec, dispo_sec, dead_sec) < 0
                      OR greatest(talk_sec, wait_sec, pause_sec, dispo_sec, dead_sec) > 65534
                    THEN 'bad_duration' END,
               CASE WHEN coalesce(e.login, '') = '' THEN 'missing_agent' END,
               CASE WHEN event_time IS NULL THEN 'missing_time' END,
               CASE WHEN e.login <> '' AND l.login IS NULL THEN 'unknown_agent' END
           ) AS reasons
    FROM coded_events e
    LEFT JOIN listed_logins l ON l.call_center = e.call_center AND l.login = e.login
)
WHERE reasons <> ''
GROUP BY ALL

WITH RECURSIVE carried AS (
    SELECT *, dense_rank() OVER (ORDER BY call_center, agent_id) AS login
    FROM (
        SELECT DISTINCT call_center, upper(rtrim(agent_id, ' ')) AS agent_id,
               nullif(upper(trim(full_name, ' ')), '') AS name
        FROM report_history
        WHERE call_center IS NOT NULL AND agent_id IS NOT NULL
    )
), logins AS (
    SELECT DISTINCT login, call_center, agent_id FROM carried
), reach(login, origin) AS (
    SELECT login, login FROM logins
    UNION
    SELECT b.login, origin
    FROM reach
    JOIN carried a USING (login)
    JOIN carried b ON b.name = a.name
    WHERE origin < b.login
), roots AS (
    SELECT login, min(origin) AS root FROM reach GROUP BY login
)
SELECT l.call_center, l.agent_id, r.call_center AS root_call_center, r.agent_id AS root_agent_id,
       count(*) OVER (PARTITION BY root) AS cluster_logins,
       count(DISTINCT l.call_center) OVER (PARTITION BY root) AS cluster_sites
FROM roots
JOIN logins l USING (login)
JOIN logins r ON r.login = root

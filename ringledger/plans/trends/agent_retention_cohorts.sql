-- uses: latest_history
WITH weeks AS (
    SELECT *, min(week_start) OVER (PARTITION BY call_center, agent_id) AS cohort_week
    FROM (
        SELECT DISTINCT call_center, agent_id, date_trunc('week', log_date)::DATE AS week_start
        FROM latest_history
    )
), cohorts AS (
    SELECT call_center, cohort_week, count(DISTINCT agent_id) AS cohort_size FROM weeks GROUP BY ALL
), grid AS (
    SELECT *,
           unnest(range(((SELECT max(log_date) FROM report_history) - cohort_week) // 7 + 1))::INT
               AS weeks_since
    FROM cohorts
)
SELECT g.call_center, g.cohort_week, weeks_since, cohort_size,
       count(agent_id) AS active_agents,
       count(agent_id) / cohort_size AS retention
FROM grid g
LEFT JOIN weeks w ON w.call_center = g.call_center AND w.cohort_week = g.cohort_week
      AND w.week_start = g.cohort_week + 7 * weeks_since
GROUP BY 1, 2, 3, 4

-- uses: latest_history
SELECT call_center, agent_id,
       min(log_date) AS first_day,
       max(log_date) AS last_day,
       count(*) AS report_days,
       coalesce(sum(total_calls), 0)::BIGINT AS total_calls,
       max(log_date) = max(latest_day) AS ongoing
FROM (
    SELECT *,
           max(log_date) OVER (PARTITION BY call_center, agent_id) AS latest_day,
           row_number() OVER (PARTITION BY call_center, agent_id ORDER BY log_date)
           - row_number() OVER (PARTITION BY call_center, agent_id, booked_calls ORDER BY log_date)
               AS run
    FROM latest_history
)
WHERE booked_calls = 0
GROUP BY call_center, agent_id, run
HAVING count(*) >= 3

-- uses: booked_event_details
SELECT *,
       rank() OVER (PARTITION BY call_center, week_start ORDER BY booked_calls DESC)::INT AS place
FROM (
    SELECT call_center, date_trunc('week', event_time)::DATE AS week_start, agent_id, full_name,
           count(*) AS booked_calls
    FROM booked_event_details
    GROUP BY ALL
)
QUALIFY place <= 3

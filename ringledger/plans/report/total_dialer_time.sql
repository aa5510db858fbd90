-- uses: coded_events
SELECT call_center, login AS agent_id, log_date,
       sign(spent) * ((20000 * abs(spent) + 3600) // 7200) / 10000 AS total_dialer_time
FROM (
    SELECT call_center, login, log_date,
           sum(talk_sec) + sum(wait_sec) + sum(pause_sec) + sum(dispo_sec) + sum(dead_sec) AS spent
    FROM coded_events
    WHERE login IS NOT NULL AND log_date IS NOT NULL
    GROUP BY 1, 2, 3
)

-- uses: coded_events
SELECT call_center, login AS agent_id, log_date,
       sign(total) * ((20000 * abs(total) + waits) // (2 * waits)) / 10000 AS average_wait_sec
FROM (
    SELECT call_center, login, log_date, sum(wait_sec) AS total, nullif(count(wait_sec), 0) AS waits
    FROM coded_events
    WHERE login IS NOT NULL AND log_date IS NOT NULL
    GROUP BY 1, 2, 3
)

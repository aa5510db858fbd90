-- uses: coded_calls, coded_events, listed_logins
WITH dialed AS (
    SELECT call_center, login, log_date,
           count(*) FILTER (written_at <= log_date + INTERVAL 25 HOUR) AS seen,
           count(*) AS total
    FROM coded_calls
    GROUP BY 1, 2, 3
), worked AS (
    SELECT call_center, login, log_date,
           count(*) FILTER (written_at <= log_date + INTERVAL 25 HOUR) AS events_seen,
           count(*) AS events_final,
           count(*) FILTER (is_sale AND written_at <= log_date + INTERVAL 25 HOUR) AS booked_seen,
           count(*) FILTER (is_sale) AS booked_final
    FROM coded_events
    WHERE log_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT call_center, login AS agent_id, log_date,
       coalesce(seen, 0) AS calls_seen, coalesce(total, 0) AS calls_final,
       events_seen, events_final, booked_seen, booked_final, events_seen = 0 AS was_missing
FROM worked
JOIN listed_logins USING (call_center, login)
LEFT JOIN dialed USING (call_center, login, log_date)
WHERE seen < total OR events_seen < events_final

-- The report for every site and day. Rounding is done on integers, so that halves are exact.
-- uses: coded_calls, coded_events
WITH worked AS (
    SELECT call_center, login, log_date,
           min(agent_id) AS agent_id,
           count(*) FILTER (is_sale) AS booked,
           count(*) FILTER (code = 'A') AS machines,
           sum(wait_sec) AS wait_total,
           nullif(count(wait_sec), 0) AS waits,
           sum(talk_sec) + sum(wait_sec) + sum(pause_sec) + sum(dispo_sec) + sum(dead_sec) AS spent
    FROM coded_events
    WHERE log_date IS NOT NULL
    GROUP BY ALL
), dialed AS (
    SELECT call_center, login, log_date,
           count(*) AS calls,
           count(*) FILTER (is_human) AS humans,
           count(*) FILTER (code = 'DROP') AS drops,
           count(*) FILTER (code = 'ADC') AS disconnected
    FROM coded_calls
    GROUP BY ALL
), directory AS (
    SELECT DISTINCT call_center, upper(rtrim(agent_id, ' ')) AS login, full_name FROM dialer_users
)
SELECT call_center, agent_id, full_name,
       coalesce(calls, 0) AS total_calls,
       coalesce(humans, 0) AS human_answered_calls,
       coalesce(drops, 0) AS drop_calls,
       booked AS booked_calls,
       machines AS answering_machine_calls,
       coalesce(disconnected, 0) AS adc_calls,
       coalesce(sign(wait_total) * ((20000 * abs(wait_total) + waits) // (2 * waits)), 0) / 10000
           AS average_wait_sec,
       log_date,
       coalesce(sign(spent) * ((20000 * abs(spent) + 3600) // 7200), 0) / 10000 AS total_dialer_time
FROM worked
JOIN directory USING (call_center, login)
LEFT JOIN dialed USING (call_center, login, log_date)

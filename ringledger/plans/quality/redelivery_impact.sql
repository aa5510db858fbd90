-- uses: coded_calls, coded_events
SELECT call_center, login AS agent_id, log_date,
       count(call_id) - count(DISTINCT call_id) AS surplus_calls,
       count(event_id) - count(DISTINCT event_id) AS surplus_events,
       count(event_id) FILTER (is_sale) - count(DISTINCT event_id) FILTER (is_sale)
           AS surplus_booked
FROM (
    SELECT call_center, login, log_date, is_sale, call_id, NULL AS event_id FROM coded_calls
    UNION ALL
    SELECT call_center, login, log_date, is_sale, NULL, event_id FROM coded_events
)
WHERE login IS NOT NULL AND log_date IS NOT NULL
GROUP BY 1, 2, 3
HAVING surplus_calls + surplus_events > 0

-- uses: latest_history, zero_filled_metrics
SELECT call_center, agent_id, log_date,
       s.total_calls AS stored_calls, c.total_calls AS computed_calls,
       s.booked_calls AS stored_booked, c.booked_calls AS computed_booked,
       CASE WHEN c.total_calls IS NULL THEN 'stored_only'
            WHEN s.id IS NULL THEN 'computed_only'
            WHEN s.total_calls = c.total_calls AND s.booked_calls = c.booked_calls THEN 'same'
            ELSE 'different' END AS verdict
FROM latest_history s
FULL JOIN zero_filled_metrics c USING (call_center, agent_id, log_date)
WHERE log_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-15'

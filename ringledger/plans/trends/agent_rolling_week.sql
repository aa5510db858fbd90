-- uses: latest_history
SELECT call_center, agent_id, d.log_date,
       count(*) AS days_7d,
       coalesce(sum(w.total_calls), 0)::BIGINT AS calls_7d,
       coalesce(sum(w.booked_calls), 0)::BIGINT AS booked_7d,
       coalesce(sum(w.total_dialer_time), 0) AS hours_7d,
       coalesce(sum(w.booked_calls), 0) / nullif(sum(w.total_dialer_time), 0) AS booked_per_hour_7d
FROM latest_history d
JOIN latest_history w USING (call_center, agent_id)
WHERE w.log_date BETWEEN d.log_date - 6 AND d.log_date
GROUP BY 1, 2, 3

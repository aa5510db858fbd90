-- uses: latest_history
SELECT *,
       booked_calls / nullif(human_answered_calls, 0) AS conversion_rate,
       booked_calls / nullif(dialer_hours, 0) AS booked_per_hour,
       rank() OVER (PARTITION BY month_start ORDER BY booked_calls DESC) AS overall_rank,
       (rank() OVER (PARTITION BY month_start ORDER BY booked_calls) - 1)
           / count(*) OVER (PARTITION BY month_start) AS share_below
FROM (
    SELECT call_center, agent_id, date_trunc('month', log_date)::DATE AS month_start,
           first(full_name ORDER BY log_date DESC) AS full_name,
           count(*) AS report_days,
           coalesce(sum(total_calls), 0)::BIGINT AS total_calls,
           coalesce(sum(human_answered_calls), 0)::BIGINT AS human_answered_calls,
           coalesce(sum(booked_calls), 0)::BIGINT AS booked_calls,
           coalesce(sum(total_dialer_time), 0) AS dialer_hours
    FROM latest_history
    GROUP BY 1, 2, 3
)

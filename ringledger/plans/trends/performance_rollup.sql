-- uses: latest_history
SELECT CASE WHEN call_center IS NULL AND month_start IS NULL THEN 'all'
            WHEN call_center IS NULL THEN 'month'
            WHEN month_start IS NULL THEN 'site'
            ELSE 'site_month' END AS rollup_level,
       call_center, month_start,
       count(DISTINCT (call_center, agent_id)) AS agents,
       count(*) AS agent_days,
       coalesce(sum(total_calls), 0)::BIGINT AS total_calls,
       coalesce(sum(human_answered_calls), 0)::BIGINT AS human_answered_calls,
       coalesce(sum(drop_calls), 0)::BIGINT AS drop_calls,
       coalesce(sum(booked_calls), 0)::BIGINT AS booked_calls,
       coalesce(sum(total_dialer_time), 0) AS dialer_hours
FROM (SELECT *, date_trunc('month', log_date)::DATE AS month_start FROM latest_history)
GROUP BY CUBE (call_center, month_start)
HAVING count(*) > 0

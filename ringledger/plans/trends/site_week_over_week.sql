-- uses: latest_history
WITH weeks AS (
    SELECT call_center, date_trunc('week', log_date)::DATE AS week_start,
           coalesce(sum(total_calls), 0)::BIGINT AS calls,
           coalesce(sum(booked_calls), 0)::BIGINT AS booked,
           list(DISTINCT agent_id) AS staff
    FROM latest_history
    GROUP BY 1, 2
)
SELECT w.call_center, w.week_start, w.calls AS total_calls, w.booked AS booked_calls,
       len(w.staff) AS agents,
       (w.calls - e.calls) / nullif(e.calls, 0) AS calls_change,
       (w.booked - e.booked) / nullif(e.booked, 0) AS booked_change,
       len(w.staff) - coalesce(len(list_intersect(w.staff, e.staff)), 0) AS agents_joined,
       coalesce(len(e.staff) - len(list_intersect(w.staff, e.staff)), 0) AS agents_left
FROM weeks w
LEFT JOIN weeks e ON e.call_center = w.call_center AND e.week_start = w.week_start - 7

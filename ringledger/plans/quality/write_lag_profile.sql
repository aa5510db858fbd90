WITH once AS (
    SELECT 'call_log' AS log_name, call_center, call_id, call_date AS logged_at, written_at
    FROM call_log
    UNION
    SELECT 'agent_log', call_center, event_id, event_time, written_at FROM agent_log
), lags AS (
    SELECT *, floor((epoch_us(written_at) - epoch_us(logged_at)) / 1e6)::BIGINT AS lag_sec
    FROM once
    WHERE logged_at IS NOT NULL
)
SELECT log_name, call_center,
       count(*) AS row_count,
       list_sort(list(lag_sec))[(count(*) + 1) // 2] AS median_lag_sec,
       list_sort(list(lag_sec))[(99 * count(*) + 99) // 100] AS p99_lag_sec,
       max(lag_sec) AS max_lag_sec,
       count(*) FILTER (lag_sec < 0) AS early_rows,
       count(*) FILTER (written_at > logged_at::DATE + INTERVAL 25 HOUR) AS missed_rows
FROM lags
GROUP BY 1, 2

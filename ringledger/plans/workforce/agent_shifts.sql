-- uses: work_spans
WITH marked AS (
    SELECT *,
           event_time > INTERVAL 1800 SECOND + max(event_time + to_seconds(logged)) OVER (
               PARTITION BY call_center, login ORDER BY event_time, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS after_break
    FROM work_spans
), numbered AS (
    SELECT *,
           count(*) FILTER (after_break) OVER (
               PARTITION BY call_center, login ORDER BY event_time, event_id
           ) AS shift
    FROM marked
)
SELECT call_center, login AS agent_id,
       min(event_time) AS shift_start,
       max(event_time + to_seconds(logged)) AS shift_end,
       count(*) AS event_count,
       sum(logged)::BIGINT AS logged_sec
FROM numbered
GROUP BY call_center, login, shift

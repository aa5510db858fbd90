-- uses: coded_calls
WITH weekdays AS (
    SELECT call_center, unnest(range(1, 8))::INT AS day_of_week
    FROM (SELECT DISTINCT call_center FROM call_log WHERE call_date IS NOT NULL)
), slots AS (
    SELECT *, unnest(range(24))::INT AS hour_of_day FROM weekdays
)
SELECT s.*,
       count(call_id) AS total_calls,
       count(*) FILTER (is_human) AS human_answered_calls,
       count(*) FILTER (code = 'DROP') AS drop_calls,
       avg(is_human::INT) AS contact_rate
FROM slots s
LEFT JOIN coded_calls c ON c.call_center = s.call_center
      AND isodow(call_date) = day_of_week AND hour(call_date) = hour_of_day
GROUP BY ALL

-- uses: dated_calls
WITH timed AS (
    SELECT * FROM dated_calls WHERE length_in_sec BETWEEN 1 AND 65534
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY call_center ORDER BY moment)::BIGINT AS in_progress
    FROM (
        SELECT call_center, call_date AS moment, 1 AS step FROM timed
        UNION ALL
        SELECT call_center, call_date + to_seconds(length_in_sec), -1 FROM timed
    )
)
SELECT call_center, moment::DATE AS log_date,
       count(*) AS calls_started,
       max(in_progress) AS peak_calls,
       first(moment ORDER BY in_progress DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY 1, 2

-- uses: coded_calls, coded_events
WITH dialed AS (
    SELECT DISTINCT call_center, call_id, code FROM coded_calls
), handled AS (
    SELECT call_center, call_id, code
    FROM coded_events
    WHERE call_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call_center, call_id ORDER BY event_id) = 1
), paired AS (
    SELECT coalesce(d.call_center, h.call_center) AS call_center,
           CASE WHEN h.call_id IS NULL THEN 'call_log_only'
                WHEN d.call_id IS NULL THEN 'agent_log_only' ELSE 'both' END AS found_in,
           d.code AS call_status,
           h.code AS event_status
    FROM dialed d
    FULL JOIN handled h ON d.call_center = h.call_center AND d.call_id = h.call_id
)
SELECT *, count(*) AS calls,
       found_in = 'both' AND call_status IS DISTINCT FROM event_status AS disagrees
FROM paired
GROUP BY call_center, found_in, call_status, event_status

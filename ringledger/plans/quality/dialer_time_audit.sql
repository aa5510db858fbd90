-- uses: coded_events, work_spans
WITH summed AS (
    SELECT call_center, login, log_date,
           sum(talk_sec) + sum(wait_sec) + sum(pause_sec) + sum(dispo_sec) + sum(dead_sec) AS spent,
           sum(talked + waited + paused + wrapped + dead) AS sound
    FROM coded_events
    WHERE login IS NOT NULL AND log_date IS NOT NULL
    GROUP BY 1, 2, 3
), edges AS (
    SELECT call_center, login, event_time::DATE AS log_date,
           epoch_us(event_time) + 1000000 * unnest([0, logged::BIGINT]) AS moment,
           unnest([1, -1]) AS step
    FROM work_spans
), stretches AS (
    SELECT *, sum(step) OVER so_far AS cycles, lead(moment) OVER so_far - moment AS micros
    FROM edges
    WINDOW so_far AS (PARTITION BY call_center, login, log_date ORDER BY moment)
), clocked AS (
    SELECT call_center, login, log_date, sum(micros) FILTER (cycles > 0) // 1000000 AS clock
    FROM stretches
    GROUP BY 1, 2, 3
)
SELECT call_center, login AS agent_id, log_date,
       coalesce(spent, 0)::BIGINT AS reported_sec,
       sound::BIGINT AS sound_sec,
       coalesce(clock, 0)::BIGINT AS clock_sec
FROM summed
JOIN clocked USING (call_center, login, log_date)
WHERE abs(reported_sec - clock_sec) > 900

-- uses: work_spans
WITH timed AS (
    SELECT *, epoch(date_trunc('second', event_time))::BIGINT AS begins
    FROM work_spans
    WHERE logged > 0
), spread AS (
    SELECT *,
           begins + paused + waited AS talk_begins,
           unnest(range(begins - begins % 1800, begins + logged, 1800)) AS slot
    FROM timed
)
SELECT call_center,
       make_timestamp(slot * 1000000) AS slot_start,
       count(DISTINCT login) AS agents,
       sum(least(begins + logged, slot + 1800) - greatest(begins, slot))::BIGINT AS logged_sec,
       sum(greatest(least(talk_begins + talked, slot + 1800) - greatest(talk_begins, slot), 0))
           ::BIGINT AS talk_sec
FROM spread
GROUP BY call_center, slot

-- uses: coded_events
SELECT call_center, login AS agent_id, code AS status, log_rows,
       log_rows / sum(log_rows) OVER (PARTITION BY call_center, login) AS agent_share,
       sum(log_rows) OVER (PARTITION BY call_center, code)
           / sum(log_rows) OVER (PARTITION BY call_center) AS site_share,
       median_talk_sec
FROM (
    SELECT call_center, login, code, count(*) AS log_rows,
           median(talk_sec::DOUBLE) AS median_talk_sec
    FROM coded_events
    WHERE login IS NOT NULL
    GROUP BY ALL
)

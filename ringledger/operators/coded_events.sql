-- Every agent-log row with its folded login and code, its day and its usable durations.
-- uses: sale_codes
SELECT e.*,
       upper(rtrim(e.agent_id, ' ')) AS login,
       upper(rtrim(e.status, ' ')) AS code,
       CAST(e.event_time AS DATE) AS log_date,
       s.code IS NOT NULL AS is_sale,
       CASE WHEN talk_sec BETWEEN 0 AND 65534 THEN talk_sec ELSE 0 END AS talked,
       CASE WHEN wait_sec BETWEEN 0 AND 65534 THEN wait_sec ELSE 0 END AS waited,
       CASE WHEN pause_sec BETWEEN 0 AND 65534 THEN pause_sec ELSE 0 END AS paused,
       CASE WHEN dispo_sec BETWEEN 0 AND 65534 THEN dispo_sec ELSE 0 END AS wrapped,
       CASE WHEN dead_sec BETWEEN 0 AND 65534 THEN dead_sec ELSE 0 END AS dead
FROM agent_log e
LEFT JOIN sale_codes s ON s.call_center = e.call_center AND s.code = upper(rtrim(e.status, ' '))

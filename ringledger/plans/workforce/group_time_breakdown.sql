-- uses: coded_events, listed_logins
SELECT call_center, user_group, date_trunc('week', log_date)::DATE AS week_start,
       count(DISTINCT login) AS agents,
       sum(talked)::BIGINT AS talk_sec,
       sum(waited)::BIGINT AS wait_sec,
       sum(paused)::BIGINT AS pause_sec,
       sum(wrapped)::BIGINT AS dispo_sec,
       sum(dead)::BIGINT AS dead_sec,
       sum(talked + wrapped + dead) / nullif(sum(talked + wrapped + dead + waited), 0) AS occupancy
FROM coded_events
JOIN listed_logins USING (call_center, login)
WHERE log_date IS NOT NULL
GROUP BY 1, 2, 3

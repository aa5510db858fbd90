-- uses: coded_events, sale_codes, listed_logins
SELECT call_center, event_id, login AS agent_id, full_name, event_time, code AS status, talk_sec,
       flagged_by
FROM coded_events
JOIN sale_codes USING (call_center, code)
JOIN listed_logins USING (call_center, login)
WHERE event_time IS NOT NULL

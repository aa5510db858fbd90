-- Each event with an agent and a time once, with its usable durations.
-- uses: coded_events
SELECT DISTINCT call_center, event_id, login, campaign_id, event_time, paused, waited, talked,
       paused + waited + talked + dead + wrapped AS logged
FROM coded_events
WHERE login IS NOT NULL AND event_time IS NOT NULL

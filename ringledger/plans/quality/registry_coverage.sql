-- uses: active_registry_rows
WITH logs AS (
    SELECT call_center, call_date::DATE AS day FROM call_log
    UNION ALL
    SELECT call_center, event_time::DATE FROM agent_log
), sites AS (
    SELECT call_center AS site,
           (SELECT max(log_date) FROM report_history h WHERE h.call_center = s.call_center)
               AS last_reported
    FROM (
        SELECT call_center FROM site_registry
        UNION SELECT call_center FROM logs
        UNION SELECT call_center FROM report_history
    ) s
    WHERE call_center IS NOT NULL
), counted AS (
    SELECT site,
           (SELECT count(*) FROM site_registry WHERE call_center = site) AS listings,
           (SELECT count(*) FROM active_registry_rows WHERE call_center = site) AS active_listings,
           (SELECT count(*) FROM logs WHERE call_center = site) AS log_rows,
           last_reported,
           (SELECT count(day) FROM logs
            WHERE call_center = site AND (day > last_reported OR last_reported IS NULL))
               AS pending_rows
    FROM sites
)
SELECT site AS call_center, * EXCLUDE (site),
       CASE WHEN listings = 0 THEN 'unlisted'
            WHEN active_listings = 0 THEN 'switched_off'
            WHEN log_rows = 0 THEN 'no_data'
            WHEN active_listings > 1 THEN 'loaded_twice'
            ELSE 'ok' END AS verdict,
       (SELECT min(r.call_center) FROM site_registry r
        WHERE listings = 0 AND upper(trim(r.call_center, ' ')) = upper(trim(site, ' ')))
           AS listed_as
FROM counted

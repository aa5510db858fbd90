-- uses: coded_calls, coded_events, sale_codes
WITH dialed AS (
    SELECT call_center, campaign_id, log_date,
           count(*) AS calls,
           count(*) FILTER (is_human) AS humans,
           count(*) FILTER (code = 'DROP') AS drops
    FROM coded_calls
    WHERE log_date IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT e.*,
           EXISTS (
               SELECT 1 FROM sale_codes s
               WHERE s.call_center = e.call_center AND s.code = e.code AND flagged_by <> 'campaign'
           ) OR EXISTS (
               SELECT 1 FROM campaign_statuses s
               WHERE s.call_center = e.call_center AND s.campaign_id = e.campaign_id
                 AND upper(rtrim(s.status, ' ')) = e.code AND upper(rtrim(s.sale, ' ')) = 'Y'
           ) AS is_own
    FROM coded_events e
), worked AS (
    SELECT call_center, campaign_id, log_date,
           count(*) FILTER (is_sale) AS booked,
           count(*) FILTER (is_own) AS own
    FROM marked
    WHERE log_date IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(d.call_center, w.call_center) AS call_center,
       coalesce(d.campaign_id, w.campaign_id) AS campaign_id,
       coalesce(d.log_date, w.log_date) AS log_date,
       coalesce(calls, 0) AS total_calls,
       coalesce(humans, 0) AS human_answered_calls,
       coalesce(drops, 0) AS drop_calls,
       coalesce(booked, 0) AS booked_calls,
       coalesce(own, 0) AS own_booked_calls
FROM dialed d
FULL JOIN worked w ON d.call_center = w.call_center AND d.log_date = w.log_date
                  AND d.campaign_id IS NOT DISTINCT FROM w.campaign_id

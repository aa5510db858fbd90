-- uses: active_registry_rows
WITH expected AS (
    SELECT call_center,
           unnest(generate_series((SELECT min(log_date) FROM report_history),
                                  (SELECT max(log_date) FROM report_history),
                                  INTERVAL 1 DAY))::DATE AS log_date
    FROM (SELECT DISTINCT call_center FROM active_registry_rows WHERE call_center <> '')
), marked AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM report_history h
               WHERE h.call_center = e.call_center AND h.log_date = e.log_date
           ) AS is_stored,
           EXISTS (
               SELECT 1 FROM site_outages o
               WHERE o.call_center = e.call_center AND starts_at <= e.log_date + INTERVAL 25 HOUR
                 AND (ends_at IS NULL OR ends_at > e.log_date + INTERVAL 25 HOUR)
           ) AS in_outage
    FROM expected e
), numbered AS (
    SELECT *, count(*) FILTER (is_stored) OVER (PARTITION BY call_center ORDER BY log_date) AS gap
    FROM marked
)
SELECT call_center, min(log_date) AS gap_start, max(log_date) AS gap_end,
       count(*) AS missing_days, count(*) FILTER (in_outage) AS outage_days
FROM numbered
WHERE NOT is_stored
GROUP BY call_center, gap

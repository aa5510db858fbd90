-- uses: active_registry_rows, site_hosts
WITH wanted AS (
    SELECT sheet_row, call_center, host,
           unnest(generate_series(DATE '2024-01-08', DATE '2024-02-04', INTERVAL 1 DAY))::DATE
               AS log_date
    FROM active_registry_rows
    JOIN site_hosts ON source_table = 'site_registry' AND row_id = sheet_row AND has_host
), campaigns AS (
    SELECT call_center, log_date,
           string_agg('&group[]=' || campaign_id, '' ORDER BY campaign_id) AS arguments
    FROM (SELECT DISTINCT call_center, call_date::DATE AS log_date, campaign_id FROM call_log)
    GROUP BY 1, 2
)
SELECT sheet_row, call_center, log_date,
       concat('https://', host, '/report.php?&query_date=', log_date, '&end_date=', log_date,
              arguments) AS url
FROM wanted
LEFT JOIN campaigns USING (call_center, log_date)

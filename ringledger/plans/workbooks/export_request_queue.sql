-- uses: site_hosts, report_period_labels
WITH teams AS (
    SELECT call_center, string_agg('&user_group[]=' || user_group, '' ORDER BY user_group) AS listed
    FROM (SELECT DISTINCT call_center, user_group FROM dialer_users)
    GROUP BY 1
), addressed AS (
    SELECT request_id, log_date, host,
           'https://' || host || '/report.php?&query_date=' || log_date || '&end_date=' || log_date
               || '&query_time=00:00:00&end_time=23:59:59' || coalesce(listed, '')
               || '&users[]=--ALL--&file_download=1' AS url
    FROM export_requests
    JOIN report_period_labels USING (request_id)
    JOIN site_hosts ON source_table = 'export_requests' AND row_id = request_id
    LEFT JOIN teams USING (call_center)
)
SELECT request_id, log_date,
       CASE WHEN host IS NULL THEN 'no_host'
            WHEN log_date IS NULL THEN 'bad_date'
            WHEN request_id = served_by THEN 'queued'
            ELSE 'duplicate' END AS outcome,
       url, served_by
FROM addressed
LEFT JOIN (SELECT url, min(request_id) AS served_by FROM addressed GROUP BY 1) USING (url)

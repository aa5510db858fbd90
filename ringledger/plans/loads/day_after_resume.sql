-- The day's stored rows after a restart. New ids are free, so they are shown as null.
-- uses: active_site_report
WITH stored AS (SELECT * FROM report_history WHERE log_date = DATE '2024-01-15')
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT NULL, *, true FROM active_site_report ANTI JOIN stored USING (call_center)

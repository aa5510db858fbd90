-- The central table after a rerun of eight days. New ids are free, so they are shown as null.
-- uses: daily_report, reachable_registry_rows
SELECT *
FROM (
    SELECT *, false AS is_new FROM report_history
    UNION ALL
    SELECT NULL, *, true FROM daily_report
) candidate
WHERE is_new = (
    log_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-15'
    AND EXISTS (SELECT 1 FROM reachable_registry_rows r WHERE r.call_center = candidate.call_center)
)

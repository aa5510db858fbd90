-- The registry rows that no exclusion rule switches off.
SELECT sheet_row, call_center, server_ip, activate_report, site_url
FROM site_registry
WHERE server_ip <> '' AND activate_report NOT IN ('', 'N')

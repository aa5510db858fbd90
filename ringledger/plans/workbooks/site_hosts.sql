SELECT *, host IS NOT NULL AS has_host
FROM (
    SELECT source_table, row_id,
           nullif(regexp_extract(site_url, 'https?://([\pL\pN_.-]+)', 1), '') AS host
    FROM (
        SELECT 'site_registry' AS source_table, sheet_row AS row_id, site_url FROM site_registry
        UNION ALL
        SELECT 'export_requests', request_id, site_url FROM export_requests
    )
)

-- uses: header_check
SELECT export_id,
       count(*) FILTER (verdict = 'unknown') = 0 AS passes,
       (count(*) FILTER (verdict = 'unknown'))::INT AS unknown_count,
       arg_min(cell, cell_index) FILTER (verdict = 'unknown') AS first_unknown,
       concat_ws(',',
           CASE WHEN count(*) FILTER (cell = 'pr') = 0 THEN 'pr' END,
           CASE WHEN count(*) FILTER (cell = 'Dialer URL') = 0 THEN 'Dialer URL' END,
           CASE WHEN count(*) FILTER (cell = 'Server IP') = 0 THEN 'Server IP' END,
           CASE WHEN count(*) FILTER (cell = 'Activate Report') = 0 THEN 'Activate Report' END
       ) AS missing_needed
FROM sheet_headers
LEFT JOIN header_check USING (export_id)
WHERE worksheet = 'Log In'
GROUP BY export_id

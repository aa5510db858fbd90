SELECT *,
       CASE WHEN coalesce(cell, '') = '' THEN 'blank'
            WHEN cell IN ('pr', 'SSH', 'Password', 'Portal URL', 'Dialer URL', 'Admin User', 'Pass',
                          'Server IP', 'Carrier', 'Caller ID', 'Host A', 'Host B', 'Registrar',
                          'Database', 'Changed', 'Portal', 'Activate Report', 'Live Date')
            THEN 'declared' ELSE 'unknown' END AS verdict
FROM (
    SELECT export_id, unnest(range(len(header_cells)))::INT AS cell_index,
           unnest(header_cells) AS cell
    FROM sheet_headers
    WHERE worksheet = 'Log In'
)

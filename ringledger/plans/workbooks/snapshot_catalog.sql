SELECT tab_id, workbook_id, title, snapshot_date IS NOT NULL AS kept, snapshot_date,
       CASE WHEN snapshot_date IS NOT NULL THEN row_number() OVER (
           PARTITION BY workbook_id ORDER BY snapshot_date DESC NULLS LAST, tab_index, tab_id
       ) - 1 END::INT AS new_index
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(title, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                     AND title NOT LIKE '%-0000'
                THEN try_strptime(title, '%d-%b-%Y')::DATE END AS snapshot_date
    FROM report_tabs
)

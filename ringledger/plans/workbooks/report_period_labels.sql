SELECT request_id, log_date IS NOT NULL AS is_valid, log_date,
       strftime(log_date, '%d-%b-%Y') AS day_label,
       base_title || ' ' || strftime(log_date, '%b-%Y') AS workbook_title
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND try_cast(run_date AS DATE) > DATE '0001-01-01'
                THEN try_cast(run_date AS DATE) - 1 END AS log_date
    FROM export_requests
)

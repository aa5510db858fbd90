SELECT 'Agents ' || strftime(log_date, '%b-%Y') AS workbook_title,
       strftime(log_date, '%d-%b-%Y') AS tab_title,
       log_date,
       (rank() OVER (PARTITION BY last_day(log_date) ORDER BY log_date DESC) - 1)::INT AS tab_index,
       count(*) AS row_count,
       coalesce(sum(total_calls), 0)::BIGINT AS total_calls,
       coalesce(sum(length(full_name)), 0)::BIGINT AS name_chars
FROM report_history
GROUP BY log_date

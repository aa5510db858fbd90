SELECT *
FROM report_history
JOIN (
    SELECT max(id) AS id,
           count(*) AS copies,
           count(DISTINCT (total_calls, human_answered_calls, drop_calls, booked_calls, adc_calls,
                           answering_machine_calls, average_wait_sec, total_dialer_time)) > 1
               AS figures_differ
    FROM report_history
    GROUP BY call_center, log_date, full_name, upper(rtrim(agent_id, ' '))
) USING (id)

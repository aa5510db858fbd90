-- uses: daily_report
SELECT DISTINCT call_center, upper(rtrim(agent_id, ' ')) AS agent_id, log_date,
       total_calls, human_answered_calls, drop_calls, booked_calls, answering_machine_calls,
       adc_calls, average_wait_sec, total_dialer_time
FROM daily_report

-- uses: active_agent_roster, total_calls, human_answered_calls, drop_calls, booked_calls
-- uses: answering_machine_calls, adc_calls, average_wait_sec, total_dialer_time
SELECT call_center, agent_id, full_name, t.total_calls, h.human_answered_calls, d.drop_calls,
       b.booked_calls, m.answering_machine_calls, a.adc_calls, w.average_wait_sec, log_date,
       s.total_dialer_time
FROM active_agent_roster
LEFT JOIN total_calls t USING (call_center, agent_id, log_date)
LEFT JOIN human_answered_calls h USING (call_center, agent_id, log_date)
LEFT JOIN drop_calls d USING (call_center, agent_id, log_date)
LEFT JOIN booked_calls b USING (call_center, agent_id, log_date)
LEFT JOIN answering_machine_calls m USING (call_center, agent_id, log_date)
LEFT JOIN adc_calls a USING (call_center, agent_id, log_date)
LEFT JOIN average_wait_sec w USING (call_center, agent_id, log_date)
LEFT JOIN total_dialer_time s USING (call_center, agent_id, log_date)

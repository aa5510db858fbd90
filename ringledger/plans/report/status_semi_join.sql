-- uses: coded_calls
SELECT call_id, call_center, agent_id, call_date, code AS status, campaign_id, lead_id,
       length_in_sec, written_at
FROM coded_calls
WHERE is_human

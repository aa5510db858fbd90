-- Every call-log row with its folded login and code, its day and what the code means.
-- uses: human_codes, sale_codes
SELECT c.*,
       upper(rtrim(c.agent_id, ' ')) AS login,
       upper(rtrim(c.status, ' ')) AS code,
       CAST(c.call_date AS DATE) AS log_date,
       h.code IS NOT NULL AS is_human,
       s.code IS NOT NULL AS is_sale
FROM call_log c
LEFT JOIN human_codes h ON h.call_center = c.call_center AND h.code = upper(rtrim(c.status, ' '))
LEFT JOIN sale_codes s ON s.call_center = c.call_center AND s.code = upper(rtrim(c.status, ' '))

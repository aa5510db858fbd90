-- uses: coded_calls
SELECT call_center, login AS agent_id, log_date, count(*) FILTER (code = 'ADC') AS adc_calls
FROM coded_calls
WHERE login IS NOT NULL AND log_date IS NOT NULL
GROUP BY 1, 2, 3

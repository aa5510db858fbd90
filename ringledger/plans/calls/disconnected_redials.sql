-- uses: dated_calls
SELECT call_center, lead_id, first_adc_at,
       count(*) AS redials,
       count(*) FILTER (code = 'ADC') AS adc_again,
       max(call_date) AS last_call_at,
       first(code ORDER BY call_date DESC, call_id DESC) AS last_status
FROM (
    SELECT *,
           min(call_date) FILTER (code = 'ADC') OVER (PARTITION BY call_center, lead_id)
               AS first_adc_at
    FROM dated_calls
    WHERE lead_id IS NOT NULL
)
WHERE call_date > first_adc_at
GROUP BY 1, 2, 3

-- uses: zero_filled_metrics
SELECT *,
       human_answered_calls / nullif(total_calls, 0) AS contact_rate,
       drop_calls / nullif(total_calls, 0) AS drop_rate,
       booked_calls / nullif(dialer_hours, 0) AS booked_per_hour
FROM (
    SELECT call_center, log_date,
           count(*) AS agents,
           sum(total_calls)::BIGINT AS total_calls,
           sum(human_answered_calls)::BIGINT AS human_answered_calls,
           sum(drop_calls)::BIGINT AS drop_calls,
           sum(booked_calls)::BIGINT AS booked_calls,
           sum(answering_machine_calls)::BIGINT AS answering_machine_calls,
           sum(adc_calls)::BIGINT AS adc_calls,
           sum(total_dialer_time::DECIMAL(18, 4))::DOUBLE AS dialer_hours
    FROM zero_filled_metrics
    GROUP BY call_center, log_date
)

-- uses: latest_history
WITH centered AS (
    SELECT call_center, agent_id, log_date, total_calls,
           median(total_calls::DOUBLE) OVER (PARTITION BY call_center) AS site_median
    FROM latest_history
), spread AS (
    SELECT *, median(abs(total_calls - site_median)) OVER (PARTITION BY call_center) AS site_mad
    FROM centered
)
SELECT *, (total_calls - site_median) / site_mad AS score
FROM spread
WHERE site_mad > 0 AND abs(total_calls - site_median) > 5 * site_mad

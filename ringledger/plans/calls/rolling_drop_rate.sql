-- uses: dated_calls
WITH daily AS (
    SELECT call_center, campaign_id, log_date,
           count(*) FILTER (code = 'DROP') AS drops,
           count(*) FILTER (is_human OR code = 'DROP') AS answered
    FROM dated_calls
    GROUP BY ALL
)
SELECT d.call_center, d.campaign_id, d.log_date, d.drops AS drop_calls,
       sum(w.drops)::BIGINT AS drops_7d,
       sum(w.answered)::BIGINT AS answered_7d,
       sum(w.drops) / nullif(sum(w.answered), 0) AS drop_rate_7d,
       100 * sum(w.drops) > 3 * sum(w.answered) AS over_limit
FROM daily d
JOIN daily w ON w.call_center = d.call_center AND w.campaign_id IS NOT DISTINCT FROM d.campaign_id
            AND w.log_date BETWEEN d.log_date - 6 AND d.log_date
GROUP BY 1, 2, 3, 4

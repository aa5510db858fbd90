WITH listings AS (
    SELECT call_center, status, NULL AS campaign_id, true AS of_system, human_answered, sale
    FROM system_statuses
    UNION ALL
    SELECT call_center, status, campaign_id, false, NULL, sale FROM campaign_statuses
)
SELECT call_center,
       upper(rtrim(status, ' ')) AS status,
       bool_or(of_system) AS in_system,
       count(DISTINCT campaign_id) AS campaigns,
       count(*) FILTER (upper(rtrim(human_answered, ' ')) = 'Y') > 0 AS is_human,
       count(*) FILTER (upper(rtrim(sale, ' ')) = 'Y') > 0 AS is_sale,
       count(*) FILTER (upper(rtrim(sale, ' ')) = 'Y') BETWEEN 1 AND count(*) - 1 AS sale_conflict
FROM listings
WHERE status IS NOT NULL
GROUP BY 1, 2

-- The codes that either list of a site calls a sale, and which list does.
SELECT call_center,
       upper(rtrim(status, ' ')) AS code,
       CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS flagged_by
FROM (
    SELECT call_center, status, sale, 'system' AS origin FROM system_statuses
    UNION ALL
    SELECT call_center, status, sale, 'campaign' FROM campaign_statuses
)
WHERE upper(rtrim(sale, ' ')) = 'Y'
GROUP BY ALL

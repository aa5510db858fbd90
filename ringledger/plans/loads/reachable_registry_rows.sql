-- The active registry rows whose site has no outage at the time of the run.
-- uses: active_registry_rows
SELECT *
FROM active_registry_rows r
WHERE NOT EXISTS (
    SELECT 1 FROM site_outages o
    WHERE o.call_center = r.call_center
      AND starts_at <= TIMESTAMP '2024-01-16 01:00:00'
      AND (ends_at IS NULL OR ends_at > TIMESTAMP '2024-01-16 01:00:00')
)

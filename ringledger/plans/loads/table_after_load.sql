-- The central table after the nightly load. New ids are free, so they are shown as null.
-- uses: agent_performance, reachable_registry_rows
SELECT *, false AS is_new FROM report_history
UNION ALL
SELECT NULL, p.*, true FROM agent_performance p JOIN reachable_registry_rows USING (call_center)

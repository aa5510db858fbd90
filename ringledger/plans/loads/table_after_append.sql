-- The central table after a plain append. New ids are free, so they are shown as null.
-- uses: agent_performance
SELECT *, false AS is_new FROM report_history
UNION ALL
SELECT NULL, *, true FROM agent_performance

-- The day's report of the active sites, each once.
-- uses: agent_performance, active_registry_rows
SELECT * FROM agent_performance SEMI JOIN active_registry_rows USING (call_center)

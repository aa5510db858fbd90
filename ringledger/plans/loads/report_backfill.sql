-- uses: daily_report, active_registry_rows
SELECT * FROM daily_report SEMI JOIN active_registry_rows USING (call_center)

-- uses: daily_report
WITH fresh AS (
    SELECT * FROM daily_report
    QUALIFY row_number() OVER (
        PARTITION BY call_center, agent_id, log_date ORDER BY full_name NULLS LAST
    ) = 1
), paired AS (
    SELECT h.id AS stored_id, f.*
    FROM fresh f
    LEFT JOIN report_history h ON h.call_center = f.call_center AND h.log_date = f.log_date
         AND upper(rtrim(h.agent_id, ' ')) = upper(rtrim(f.agent_id, ' '))
)
SELECT *, CASE WHEN stored_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action FROM paired
UNION ALL
SELECT *, 'kept' FROM report_history ANTI JOIN paired ON id = stored_id

-- uses: latest_history
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY call_center, agent_id ORDER BY log_date)
           - row_number() OVER (PARTITION BY call_center, agent_id, full_name ORDER BY log_date)
               AS run
    FROM latest_history
), runs AS (
    SELECT call_center, agent_id, full_name, min(log_date) AS valid_from, count(*) AS report_days
    FROM numbered
    GROUP BY call_center, agent_id, full_name, run
)
SELECT call_center, agent_id, (row_number() OVER in_order)::INT AS version_no, full_name,
       valid_from, lead(valid_from) OVER in_order AS valid_to, report_days
FROM runs
WINDOW in_order AS (PARTITION BY call_center, agent_id ORDER BY valid_from)

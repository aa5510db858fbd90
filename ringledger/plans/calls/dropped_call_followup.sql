-- uses: dated_calls
WITH contacts AS (
    SELECT * FROM dated_calls
    WHERE is_human AND code <> 'DROP'
    QUALIFY row_number() OVER (PARTITION BY call_center, lead_id, call_date ORDER BY call_id) = 1
)
SELECT d.call_center, d.call_id, d.lead_id, d.call_date,
       n.call_id AS next_call_id,
       n.code AS next_status,
       (epoch_us(n.call_date) - epoch_us(d.call_date)) // 1000000 AS delay_sec
FROM (SELECT * FROM dated_calls WHERE code = 'DROP' AND lead_id IS NOT NULL) d
ASOF LEFT JOIN contacts n
  ON n.call_center = d.call_center AND n.lead_id = d.lead_id AND d.call_date < n.call_date

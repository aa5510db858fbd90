-- uses: dated_calls
WITH numbered AS (
    SELECT *,
           count_if(is_sale) OVER (PARTITION BY call_center, lead_id
                                   ORDER BY call_date DESC, call_id DESC) AS sale
    FROM dated_calls
    WHERE lead_id IS NOT NULL AND (is_sale OR is_human AND code <> 'DROP')
), shares AS (
    SELECT call_center, login, bool_or(is_sale) AS closed,
           count(*) / sum(count(*)) OVER (PARTITION BY call_center, lead_id, sale) AS share
    FROM numbered
    WHERE sale > 0
    GROUP BY call_center, lead_id, sale, login
)
SELECT call_center, login AS agent_id,
       count(*) FILTER (closed) AS closed_sales,
       count(*) FILTER (NOT closed) AS assisted_sales,
       sum(share) AS credit
FROM shares
GROUP BY 1, 2

-- uses: dated_calls
SELECT call_center, least(place, 10)::INT AS attempt,
       count(*) AS calls,
       count(*) FILTER (is_human) AS human_calls,
       count(*) FILTER (is_sale) AS sale_calls,
       count(*) FILTER (is_human AND contacts = 1) AS first_contacts,
       avg(is_human::INT) AS contact_rate
FROM (
    SELECT *, row_number() OVER so_far AS place, sum(is_human::INT) OVER so_far AS contacts
    FROM dated_calls
    WHERE lead_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY call_center, lead_id ORDER BY call_date, call_id)
)
GROUP BY 1, 2

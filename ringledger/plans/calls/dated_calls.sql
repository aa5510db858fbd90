-- Each call that has a time, once.
-- uses: coded_calls
SELECT DISTINCT * FROM coded_calls WHERE call_date IS NOT NULL

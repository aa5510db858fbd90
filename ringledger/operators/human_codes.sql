-- The codes that a site's system list calls human-answered.
SELECT DISTINCT call_center, upper(rtrim(status, ' ')) AS code
FROM system_statuses
WHERE upper(rtrim(human_answered, ' ')) = 'Y'

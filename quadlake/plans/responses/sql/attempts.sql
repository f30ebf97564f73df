-- Each attempt once, with whether it is usable.
SELECT DISTINCT *, coalesce(status = 200 AND json_valid(body), false) AS usable
FROM response_log

-- uses: usage_records
SELECT course_id, usage_date, count(*) AS elements,
       count(DISTINCT (views, participations)) AS versions, elements - versions AS extra_copies,
       min(views) AS min_views, max(views) AS max_views
FROM usage_records
WHERE course_id IS NOT NULL AND usage_date IS NOT NULL
GROUP BY course_id, usage_date
HAVING count(*) > 1

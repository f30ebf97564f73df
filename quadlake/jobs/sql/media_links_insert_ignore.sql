-- uses: category_paths
SELECT DISTINCT ON (media_id, course_id, in_context)
       media_id, course_id, in_context, delivery_id, batch
FROM (SELECT *, 1 AS batch FROM category_paths WHERE fetched_at < '2020-04-01'
      UNION ALL
      SELECT *, 2 FROM category_paths WHERE fetched_at >= '2020-03-25')
WHERE course_id IS NOT NULL
ORDER BY batch, delivery_id

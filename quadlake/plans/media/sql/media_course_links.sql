-- uses: category_paths
SELECT DISTINCT media_id, course_id, in_context FROM category_paths WHERE course_id IS NOT NULL

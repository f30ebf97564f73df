-- uses: category_paths
SELECT date_trunc('week', fetched_at)::DATE AS week_start,
       CASE WHEN piece = '' THEN 'empty'
            WHEN NOT in_tree THEN 'other_tree'
            WHEN course_id IS NULL THEN 'invalid_id'
            ELSE 'linked' END AS outcome,
       count(*) AS pieces, count(DISTINCT media_id) AS media
FROM category_paths
GROUP BY ALL

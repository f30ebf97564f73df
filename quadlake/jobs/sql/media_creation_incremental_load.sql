-- uses: loadable_entries, category_paths
WITH after_first AS (
    SELECT 1 AS run, * FROM loadable_entries
    WHERE fetched_at <= '2020-03-20 06:00:00' AND created_at >= '2020-03-01'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT 2, * FROM loadable_entries
    WHERE fetched_at <= '2020-04-10 06:00:00' AND created_at >= (
        SELECT coalesce(max(created_at), '2020-03-01')
        FROM (SELECT DISTINCT ON (media_id) * FROM after_first ORDER BY run, delivery_id))
), taken AS (
    SELECT * FROM after_second
    UNION ALL
    SELECT 3, * FROM loadable_entries
    WHERE fetched_at <= '2020-04-30 06:00:00' AND created_at >= (
        SELECT coalesce(max(created_at), '2020-03-01')
        FROM (SELECT DISTINCT ON (media_id) * FROM after_second ORDER BY run, delivery_id))
)
SELECT media_id, run, created_at, name, duration,
       (SELECT count(DISTINCT (course_id, in_context))
        FROM category_paths p SEMI JOIN taken USING (delivery_id)
        WHERE p.media_id = m.media_id AND course_id IS NOT NULL) AS links
FROM (SELECT DISTINCT ON (media_id) * FROM taken ORDER BY run, delivery_id) m

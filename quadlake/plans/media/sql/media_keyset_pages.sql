WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY created_epoch, media_id) - 1 AS n
    FROM (SELECT DISTINCT created_epoch, media_id FROM media_entries
          WHERE created_epoch >= 1583020800)
)
SELECT a.created_epoch, a.media_id, a.n // 500 + 1 AS page, (a.n % 500 + 1)::INT AS position,
       b.created_epoch AS resume_epoch, b.media_id AS resume_media_id
FROM numbered a LEFT JOIN numbered b ON b.n = a.n - a.n % 500 - 1

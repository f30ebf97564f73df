-- Every category path of every delivery, with the course that it names.
SELECT *, starts_with(piece, 'Campus_LMS>site>channels>') AS in_tree,
       CASE WHEN in_tree AND split_part(piece, '>', 4) SIMILAR TO '[0-9]{1,18}'
            THEN split_part(piece, '>', 4)::BIGINT END AS course_id,
       ends_with(piece, '>InContext') AS in_context
FROM (SELECT delivery_id, fetched_at, media_id,
             unnest(string_split(coalesce(categories, ''), ',')) AS piece
      FROM media_entries)

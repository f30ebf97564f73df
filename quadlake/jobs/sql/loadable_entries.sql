-- The deliveries with a category under the root.
SELECT *, make_timestamp(created_epoch * 1000000) AS created_at
FROM media_entries
WHERE list_bool_or([starts_with(piece, 'Campus_LMS') FOR piece IN string_split(categories, ',')])

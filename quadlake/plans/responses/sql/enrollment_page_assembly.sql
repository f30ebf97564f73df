-- uses: enrollment_pages
SELECT request_key, count(*) AS pages, max(page) AS last_page, sum(nodes)::BIGINT AS nodes,
       coalesce(list_aggr(flatten(list(ids ORDER BY page)), 'string_agg'), '') AS enrollment_ids,
       last(end_cursor ORDER BY page) AS end_cursor,
       last(has_next ORDER BY page) AS has_next_page,
       min(page) = 1 AND count(*) = max(page) AND has_next_page IS FALSE AS complete
FROM enrollment_pages
GROUP BY request_key

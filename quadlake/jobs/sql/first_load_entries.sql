-- The deliveries that a single load into empty tables takes.
-- uses: loadable_entries
SELECT *
FROM loadable_entries
WHERE fetched_at <= '2020-04-30 06:00:00' AND created_at >= '2020-03-01'

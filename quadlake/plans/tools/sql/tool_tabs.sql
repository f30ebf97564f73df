-- Every tab whose id ends in a number.
-- uses: counted_pages
SELECT request_key, page, place, try_cast(id_text AS BIGINT) AS type_id, tab ->> 'label' AS label,
       list_contains(json_keys(tab), 'hidden') AS hidden
FROM (SELECT *, string_split(tab ->> 'id', '_')[-1] AS id_text
      FROM (SELECT request_key, page, unnest(tabs) AS tab, generate_subscripts(tabs, 1) AS place
            FROM (SELECT *, body -> '$[*]' AS tabs FROM counted_pages WHERE source = 'tabs')))
WHERE id_text SIMILAR TO '[0-9]{1,18}'

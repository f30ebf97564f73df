WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, item_id, number, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT *, row_number() OVER () AS number FROM split))
), hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.place, d.place + len(i.ahead))) AS place
    FROM windows d JOIN windows i ON d.word = i.word AND d.ahead[:len(i.ahead)] = i.ahead
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL AND (len(i.ahead) = 10 OR i.place = 1)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id

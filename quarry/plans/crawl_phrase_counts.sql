WITH head AS (SELECT line_no, path FROM crawl_manifest ORDER BY line_no LIMIT 100),
files AS (SELECT DISTINCT path FROM head WHERE path <> ''),
corpus AS (SELECT path, line_no, text FROM crawl_lines WHERE path IN (SELECT path FROM files))
SELECT phrase, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), 'i feel ([a-z'',.?!#]+)', 1)) AS phrase FROM corpus)
GROUP BY phrase HAVING count(*) > 30

SELECT '(' || phrase || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM (SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), 'i feel ([a-z'',.?!#]+)', 1)) AS phrase FROM crawl_lines)
GROUP BY phrase HAVING count(*) > 30

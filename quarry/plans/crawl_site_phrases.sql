WITH numbered AS (
  SELECT path, line_no, text,
    max(CASE WHEN text = 'WARC/1.0' THEN line_no END) OVER (PARTITION BY path ORDER BY line_no) AS record
  FROM crawl_lines),
sites AS (
  SELECT path, record, lower(regexp_extract(arg_min(text, line_no), '^.*?://([^/:?#]*)', 1)) AS site
  FROM numbered WHERE record IS NOT NULL AND starts_with(text, 'WARC-Target-URI: ') GROUP BY path, record),
found AS (
  SELECT path, record, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), 'i feel ([a-z'',.?!#]+)', 1)) AS phrase
  FROM numbered)
SELECT site, phrase, count(*) AS count, count(DISTINCT (path, record)) AS pages
FROM found JOIN sites USING (path, record) WHERE site <> '' GROUP BY site, phrase

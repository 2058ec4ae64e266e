WITH numbered AS (
  SELECT path, line_no, text,
    max(CASE WHEN text = 'WARC/1.0' THEN line_no END) OVER (PARTITION BY path ORDER BY line_no) AS record
  FROM crawl_lines),
sites AS (
  SELECT path, record, lower(regexp_extract(arg_min(text, line_no), '^.*?://([^/:?#]*)', 1)) AS site
  FROM numbered WHERE record IS NOT NULL AND starts_with(text, 'WARC-Target-URI: ') GROUP BY path, record),
heads AS (SELECT path, record, min(line_no) AS blank FROM numbered WHERE text = '' AND record IS NOT NULL GROUP BY path, record),
words AS (
  SELECT site, lower(replace(w, 'İ', 'i̇')) AS word
  FROM numbered JOIN heads USING (path, record) JOIN sites USING (path, record),
    unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS t(w)
  WHERE line_no > blank AND site <> ''),
counts AS (SELECT site, word, count(*) AS count FROM words GROUP BY site, word),
scored AS (
  SELECT *, count * ln((SELECT count(DISTINCT site) FROM counts) / sites) AS score
  FROM counts JOIN (SELECT word, count(*) AS sites FROM counts GROUP BY word) USING (word)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY round(ln(score), 10) DESC, word) AS INT) AS rank
  FROM scored WHERE score > 0)
SELECT site, word, rank, count, sites, score FROM ranked WHERE rank <= 10

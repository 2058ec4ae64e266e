WITH phr AS (
  SELECT line_no, replace(f[1], '#', '') AS term
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM lexicon_lines WHERE lexicon = 'phrase')
  WHERE len(f) >= 2 AND regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
asked AS (
  SELECT DISTINCT term AS query, lower(w) AS word FROM phr, unnest(regexp_extract_all(term, '[\p{L}\p{N}]+')) AS t(w) WHERE contains(term, ' ')),
texts AS (
  SELECT text, min(line_id) AS line_id, regexp_extract_all(text, '[\p{L}\p{N}]+') AS words FROM review_lines GROUP BY text),
stats AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM texts),
postings AS (
  SELECT line_id, lower(replace(w, 'İ', 'i̇')) AS word, count(*) AS f, any_value(len(words)) AS size
  FROM texts, unnest(words) AS t(w) GROUP BY ALL),
rarity AS (SELECT word, ln(1 + ((SELECT n FROM stats) - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM postings GROUP BY word),
scored AS (
  SELECT query, line_id, sum(idf * 2.2 * f / (f + 0.3 + 0.9 * size / (SELECT mean FROM stats))) AS score
  FROM asked JOIN postings USING (word) JOIN rarity USING (word) GROUP BY query, line_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY round(ln(score), 10) DESC, line_id) AS INT) AS rank FROM scored)
SELECT query, rank, line_id, text, score FROM ranked JOIN texts USING (line_id) WHERE rank <= 10

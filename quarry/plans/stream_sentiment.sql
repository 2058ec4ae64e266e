WITH
emo AS (
  SELECT f[1] AS term, f[2] AS emotion, CAST(f[3] AS DOUBLE) AS flag
  FROM (SELECT string_split(line, chr(9)) AS f FROM lexicon_lines WHERE lexicon = 'emotion' AND contains(line, '1'))
  WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
emotion AS (
  SELECT term, sum(CASE WHEN emotion IN ('anger', 'disgust', 'fear', 'negative', 'sadness') THEN -abs(flag) ELSE flag END) AS score FROM emo GROUP BY term),
hash AS (
  SELECT f[1] AS emotion, f[2] AS term, CAST(f[3] AS DOUBLE) AS value
  FROM (SELECT string_split(line, chr(9)) AS f FROM lexicon_lines WHERE lexicon = 'hashtag')
  WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
hashtag AS (
  SELECT term, sum(CASE WHEN emotion IN ('anger', 'disgust', 'fear', 'negative', 'sadness') THEN -abs(value) ELSE value END) AS score FROM hash GROUP BY term),
phr AS (
  SELECT line_no, replace(f[1], '#', '') AS term, CAST(f[2] AS DOUBLE) AS score
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM lexicon_lines WHERE lexicon = 'phrase')
  WHERE len(f) >= 2 AND regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
phrase AS (SELECT term, arg_max(score, line_no) AS score FROM phr GROUP BY term),
aff AS (
  SELECT line_no, f[1] AS term, CAST(f[4] AS DOUBLE) AS score
  FROM (SELECT line_no, string_split(line, ',') AS f FROM lexicon_lines
        WHERE lexicon = 'affect' AND NOT contains(line, 'weight'))
  WHERE len(f) >= 4 AND regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
affect AS (SELECT term, arg_max(score, line_no) AS score FROM aff GROUP BY term),
lexicons AS (
  SELECT 'emotion' AS lexicon, term, score FROM emotion
  UNION ALL SELECT 'hashtag', term, score FROM hashtag
  UNION ALL SELECT 'phrase', term, score FROM phrase
  UNION ALL SELECT 'affect', term, score FROM affect),
stopwords AS (
  SELECT DISTINCT w AS word FROM (SELECT unnest(string_split(line, ',')) AS w FROM lexicon_lines WHERE lexicon = 'stopwords')
  WHERE w <> ''),
one AS (SELECT post_id, any_value(text) AS text, any_value(geo) AS geo FROM posts WHERE lang = 'en' AND NOT starts_with(text, 'RT') GROUP BY post_id),
raw AS (
  SELECT post_id, t.token, t.pos FROM one,
  unnest(string_split(lower(replace(text, 'İ', 'i̇')), ' ')) WITH ORDINALITY AS t(token, pos)),
kept AS (
  SELECT post_id, pos, token FROM raw
  WHERE token <> '' AND NOT starts_with(token, 't.') AND NOT starts_with(token, 'http')
    AND NOT starts_with(token, '@') AND NOT starts_with(token, '#')
    AND token NOT IN (SELECT word FROM stopwords)),
scores AS (
  SELECT one.post_id,
    coalesce(sum(CASE WHEN l.lexicon = 'emotion' THEN l.score END), 0.0) AS s1,
    coalesce(sum(CASE WHEN l.lexicon = 'hashtag' THEN l.score END), 0.0) AS s2,
    coalesce(sum(CASE WHEN l.lexicon = 'phrase' THEN l.score END), 0.0) AS s3,
    coalesce(sum(CASE WHEN l.lexicon = 'affect' THEN l.score END), 0.0) AS s4
  FROM one LEFT JOIN kept k ON k.post_id = one.post_id LEFT JOIN lexicons l ON l.term = k.token
  GROUP BY one.post_id),
rows AS (
  SELECT CAST(floor(epoch_us(p.received_at) / 10000000) AS BIGINT) AS batch_id, p.text AS Tweet, CAST(sign(sign(s1) + sign(s2) + sign(s3) + sign(s4)) AS DOUBLE) AS ratings, CASE WHEN p.geo IS NULL THEN 'NONE' ELSE (CASE WHEN CAST(p.geo.lat AS VARCHAR) LIKE '%.%' OR CAST(p.geo.lat AS VARCHAR) LIKE '%e%' THEN CAST(p.geo.lat AS VARCHAR) ELSE CAST(p.geo.lat AS VARCHAR) || '.0' END) || ' ' || (CASE WHEN CAST(p.geo.lon AS VARCHAR) LIKE '%.%' OR CAST(p.geo.lon AS VARCHAR) LIKE '%e%' THEN CAST(p.geo.lon AS VARCHAR) ELSE CAST(p.geo.lon AS VARCHAR) || '.0' END) END AS place
  FROM posts p JOIN scores USING (post_id)
  WHERE p.lang = 'en' AND NOT starts_with(p.text, 'RT'))
SELECT DISTINCT batch_id, Tweet, ratings, place FROM rows

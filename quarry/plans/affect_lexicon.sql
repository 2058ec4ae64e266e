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
  WHERE w <> '')
SELECT term, score FROM affect

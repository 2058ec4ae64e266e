WITH tags AS (
  SELECT f[1] AS word, arg_max(f[2], line_no) AS tag
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM lexicon_lines WHERE lexicon = 'pos')
  WHERE len(f) >= 2 GROUP BY f[1]),
tok AS (
  SELECT line_id, t.token, t.pos FROM review_lines,
  unnest(list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '')) WITH ORDINALITY AS t(token, pos)),
plain AS (
  SELECT line_id, pos, token, lower(replace(token, 'İ', 'i̇')) AS word, coalesce(tags.tag,
    CASE WHEN lower(replace(token, 'İ', 'i̇')) LIKE '%ing' THEN 'VBG' WHEN lower(replace(token, 'İ', 'i̇')) LIKE '%ed' THEN 'VBD'
         WHEN lower(replace(token, 'İ', 'i̇')) LIKE '%ly' THEN 'RB' ELSE 'NN' END) AS tag
  FROM tok LEFT JOIN tags ON tags.word = lower(replace(token, 'İ', 'i̇'))),
placed AS (SELECT *, lag(tag) OVER (PARTITION BY line_id ORDER BY pos) AS before FROM plain),
final AS (
  SELECT line_id, pos, token || '_' || CASE WHEN tag = 'VB' AND before IN ('DT', 'PRP$', 'JJ') THEN 'NN'
                                            WHEN tag = 'NN' AND before = 'MD' THEN 'VB' ELSE tag END AS t
  FROM placed)
SELECT r.line_id, coalesce(string_agg(f.t, ' ' ORDER BY f.pos), '') AS tagged
FROM review_lines r LEFT JOIN final f USING (line_id) GROUP BY r.line_id

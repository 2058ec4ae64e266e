WITH tags AS (
  SELECT f[1] AS word, arg_max(f[2], line_no) AS tag
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM lexicon_lines WHERE lexicon = 'pos')
  WHERE len(f) >= 2 GROUP BY f[1]),
tok AS (
  SELECT line_id, t.token, t.pos FROM review_lines,
  unnest(list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '')) WITH ORDINALITY AS t(token, pos)),
tagged_tok AS (
  SELECT line_id, pos, token || '_' || coalesce(tags.tag,
    CASE WHEN lower(replace(token, 'İ', 'i̇')) LIKE '%ing' THEN 'VBG' WHEN lower(replace(token, 'İ', 'i̇')) LIKE '%ed' THEN 'VBD'
         WHEN lower(replace(token, 'İ', 'i̇')) LIKE '%ly' THEN 'RB' ELSE 'NN' END) AS t
  FROM tok LEFT JOIN tags ON tags.word = lower(replace(tok.token, 'İ', 'i̇'))),
tagged AS (
  SELECT r.line_id, coalesce(string_agg(tt.t, ' ' ORDER BY tt.pos), '') AS tagged
  FROM review_lines r LEFT JOIN tagged_tok tt USING (line_id) GROUP BY r.line_id)
SELECT line_id, tagged FROM tagged

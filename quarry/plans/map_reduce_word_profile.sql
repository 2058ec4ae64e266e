WITH words AS (
  SELECT line_id, unnest(list_filter(regexp_split_to_array(lower(replace(text, 'İ', 'i̇')), '[ \t\n\r\f]+'), lambda t: t <> '')) AS word FROM review_lines),
counts AS (SELECT line_id, word, count(*) AS n FROM words GROUP BY line_id, word)
SELECT word, count(*) AS lines, avg(n) AS mean_count, max(n) AS max_count FROM counts GROUP BY word

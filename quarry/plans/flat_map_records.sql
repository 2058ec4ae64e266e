SELECT line_id AS key, word, count(*) AS count
FROM (SELECT line_id, unnest(list_filter(regexp_split_to_array(lower(replace(text, 'İ', 'i̇')), '[ \t\n\r\f]+'), lambda t: t <> '')) AS word FROM review_lines)
GROUP BY line_id, word

SELECT path, line_no, CAST(m.pos AS INTEGER) AS match_no, m.phrase
FROM crawl_lines, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), 'i feel ([a-z'',.?!#]+)', 1)) WITH ORDINALITY AS m(phrase, pos)

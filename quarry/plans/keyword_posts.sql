SELECT post_id, created_at, received_at, lang, text, geo FROM posts
WHERE (list_contains(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), 'feel') AND list_contains(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), 'so'))
   OR (list_contains(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), 'this') AND list_contains(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), 'was') AND list_contains(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), 'not'))

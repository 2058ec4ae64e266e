WITH counted AS (
  SELECT post_id, arg_min(text, received_at) AS text, epoch_us(arg_min(created_at, received_at)) // 3600000000 AS hour
  FROM posts WHERE lang = 'en' AND NOT starts_with(text, 'RT') AND received_at <= created_at + INTERVAL 24 HOURS GROUP BY post_id),
tags AS (
  SELECT DISTINCT post_id, hour, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '#([\p{L}\p{N}_]+)', 1)) AS hashtag FROM counted),
counts AS (SELECT hour, hashtag, count(*) AS posts FROM tags GROUP BY hour, hashtag),
risen AS (
  SELECT a.hour, a.hashtag, a.posts, CAST(coalesce(sum(b.posts), 0) AS BIGINT) AS before
  FROM counts a LEFT JOIN counts b ON a.hashtag = b.hashtag AND b.hour BETWEEN a.hour - 24 AND a.hour - 1 GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY posts * 24 - before DESC, hashtag) AS INT) AS rank
  FROM risen WHERE posts * 24 > before)
SELECT make_timestamp(hour * 3600000000) AS hour, hashtag, rank, posts, before, posts - before / 24 AS rise FROM ranked WHERE rank <= 10

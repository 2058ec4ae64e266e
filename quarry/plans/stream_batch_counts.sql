SELECT CAST(floor(epoch_us(received_at) / 10000000) AS BIGINT) AS batch_id,
       count(*) FILTER (WHERE lang = 'en' AND NOT starts_with(text, 'RT')) AS n_posts
FROM posts GROUP BY 1

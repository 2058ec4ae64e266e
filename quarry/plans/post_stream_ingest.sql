SELECT post_id, created_at, received_at, lang, text, geo FROM posts

SELECT post_id, created_at, received_at, lang, text, geo FROM posts WHERE lang = 'en' AND NOT starts_with(text, 'RT')

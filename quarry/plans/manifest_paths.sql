SELECT line_no, 'store://crawl/' || coalesce(path, '') AS full_path
FROM crawl_manifest ORDER BY line_no LIMIT 100

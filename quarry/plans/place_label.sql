SELECT post_id, CASE WHEN geo IS NULL THEN 'NONE' ELSE (CASE WHEN CAST(geo.lat AS VARCHAR) LIKE '%.%' OR CAST(geo.lat AS VARCHAR) LIKE '%e%' THEN CAST(geo.lat AS VARCHAR) ELSE CAST(geo.lat AS VARCHAR) || '.0' END) || ' ' || (CASE WHEN CAST(geo.lon AS VARCHAR) LIKE '%.%' OR CAST(geo.lon AS VARCHAR) LIKE '%e%' THEN CAST(geo.lon AS VARCHAR) ELSE CAST(geo.lon AS VARCHAR) || '.0' END) END AS place FROM (SELECT post_id, arg_max(geo, received_at) FILTER (WHERE geo IS NOT NULL) AS geo FROM posts GROUP BY post_id)

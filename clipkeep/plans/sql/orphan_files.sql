WITH
-- include tables
, videos AS (SELECT DISTINCT account_id, 0 AS scope, url, video_id, title, is_generic FROM visits),
files AS (SELECT *, 0 AS scope FROM current_files),
-- include chain
SELECT account_id, file_name, size_bytes, modified_at
FROM files ANTI JOIN fits USING (account_id, file_name)
WHERE is_file AND NOT is_hidden AND title_rank IS NOT NULL

WITH
-- include tables
, videos AS (
    SELECT DISTINCT account_id, run_no AS scope, 'any' AS url, 'any' AS video_id, title, is_generic
    FROM visits WHERE NOT is_generic
),
files AS (SELECT *, run_no AS scope FROM scanned WHERE phase = 'before'),
-- include name_fits
SELECT account_id, scope AS run_no, title,
       count(*) FILTER (method = 'exact') AS exact_count,
       count(*) FILTER (method = 'prefix') AS prefix_count,
       count(*) FILTER (method = 'trunc20') AS trunc20_count,
       count(*) FILTER (method = 'trunc15') AS trunc15_count,
       first(method ORDER BY preference, file_name) AS method,
       first(file_name ORDER BY preference, file_name) AS file_name
FROM videos
LEFT JOIN (SELECT * FROM name_fits WHERE method <> 'id') USING (account_id, scope, title)
GROUP BY account_id, scope, title

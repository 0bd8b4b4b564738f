WITH
-- include tables
, whole AS (SELECT * FROM pairs WHERE url <> '' AND file_name <> ''),
videos AS (
    SELECT account_id, 0 AS scope, url, video_id, title, is_generic FROM visits
    UNION SELECT account_id, 0, url, string_split(url, '/')[-1], NULL, NULL FROM whole
),
files AS (
    SELECT account_id, 0 AS scope, file_name,
           regexp_replace(file_name, '\.[^.]*$', '') AS stem,
           regexp_extract(file_name, '\.([^.]*)$', 1) AS extension,
           stem.replace('_FULL_HD', '').replace('_HD', '').replace('_HQ', '').replace('_FULL', '')
               AS bare_stem,
           list_position(media_extensions, extension) AS media_rank,
           list_position(title_extensions, extension) AS title_rank,
           NOT starts_with(file_name, '.') AND media_rank IS NOT NULL AS is_media
    FROM (SELECT account_id, file_name FROM whole
          UNION SELECT account_id, file_name FROM current_files), settings
),
-- include name_fits
, claims AS (SELECT DISTINCT account_id, url, file_name, true AS is_claimed FROM name_fits),
valid_videos AS (
    SELECT account_id, url FROM visits
    WHERE regexp_matches(url, '/video/|/movie/|/watch/|/view/')
      AND NOT regexp_matches(url, '/mine|/my-movies|/videos|/dashboard')
      AND len(string_split(url, '/')) > 4 AND length(video_id) >= 5
),
rivals AS (
    SELECT account_id, file_name, count(*) AS rival_count, min(url) AS rival
    FROM claims SEMI JOIN valid_videos USING (account_id, url) GROUP BY ALL
),
judged AS (
    SELECT account_id, url, file_name,
           CASE WHEN is_claimed THEN 'confirmed' WHEN rival IS NULL THEN 'unproven'
                WHEN rival_count = 1 THEN 'moved' ELSE 'dropped' END AS verdict,
           CASE verdict WHEN 'moved' THEN rival WHEN 'dropped' THEN NULL ELSE url END AS new_url
    FROM whole LEFT JOIN claims USING (account_id, url, file_name)
    LEFT JOIN rivals USING (account_id, file_name)
),
saved AS (
    SELECT DISTINCT account_id, url, true AS is_saved
    FROM (SELECT account_id, url, file_name FROM claims
          UNION SELECT account_id, new_url, file_name FROM judged)
    SEMI JOIN current_files USING (account_id, file_name)
)
SELECT judged.*, verdict IN ('moved', 'dropped') AND is_saved IS NULL AS needs_download
FROM judged LEFT JOIN saved USING (account_id, url)

-- The input tables without repeated rows, and with the columns that follow from each row.
settings AS (
    SELECT '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$' AS padding,
           ['untitled', 'bez názvu', 'no title', 'no name', 'untitled video', 'new video', 'video',
            'my video'] AS generic_titles,
           ['mp4', 'mov', 'avi', 'mkv', 'webm'] AS media_extensions,
           ['mp4', 'avi', 'mov', 'mkv', 'wmv', 'webm'] AS title_extensions
),
links AS (
    SELECT DISTINCT *, string_split(url, '/')[-1] AS video_id,
           len(string_split(url, '/')) - 1 AS slash_count,
           CASE WHEN coalesce(url, '') = '' THEN 'empty'
                WHEN NOT regexp_matches(url, '/video/|/movie/|/watch/|/view/') THEN 'not_video'
                WHEN regexp_matches(url, '/video/mine|/my-movies|/videos|/dashboard') THEN 'listing'
                WHEN length(video_id) <= 3 THEN 'no_id'
                WHEN slash_count < 4 OR contains(url, '/mine') OR length(video_id) = 4
                    THEN 'rejected'
                ELSE 'valid' END AS verdict
    FROM found_links
),
requests AS (SELECT DISTINCT * FROM download_requests),
visits AS (
    SELECT v.*, string_split(url, '/')[-1] AS video_id,
           length(title) < 3 OR list_contains(generic_titles, lower(title)) AS is_generic
    FROM (SELECT DISTINCT video_visits.* REPLACE (regexp_replace(title, padding, '', 'g') AS title)
          FROM video_visits, settings) v, settings
),
run_videos AS (
    SELECT account_id, run_no, url, video_id, title, is_generic,
           min(visit_id) OVER video AS first_visit_id
    FROM visits
    WHERE url IS NOT NULL
    WINDOW video AS (PARTITION BY account_id, run_no, url)
    QUALIFY visit_id = max(visit_id) OVER video
),
file_names AS (
    SELECT file_name,
           regexp_replace(file_name, '\.[^.]*$', '') AS stem,
           regexp_extract(file_name, '\.([^.]*)$', 1) AS extension,
           stem.replace('_FULL_HD', '').replace('_HD', '').replace('_HQ', '').replace('_FULL', '')
               AS bare_stem,
           starts_with(file_name, '.') AS is_hidden,
           list_position(media_extensions, extension) AS media_rank,
           list_position(title_extensions, extension) AS title_rank,
           NOT is_hidden AND media_rank IS NOT NULL AS is_media
    FROM (SELECT file_name FROM folder_entries UNION SELECT file_name FROM match_reviews), settings
),
entries AS (SELECT DISTINCT * FROM folder_entries JOIN file_names USING (file_name)),
scans AS (
    SELECT account_id, run_no, phase,
           row_number() OVER (PARTITION BY account_id ORDER BY run_no, phase = 'after') AS step,
           count(*) OVER (PARTITION BY account_id) AS last_step
    FROM (SELECT DISTINCT account_id, run_no, phase FROM entries WHERE phase IN ('before', 'after'))
),
scanned AS (SELECT * FROM entries JOIN scans USING (account_id, run_no, phase)),
current_files AS (SELECT * FROM scanned WHERE step = last_step),
new_entries AS (
    SELECT * FROM (SELECT * FROM scanned WHERE phase = 'after')
    ANTI JOIN (SELECT * FROM scanned WHERE phase = 'before') USING (account_id, run_no, file_name)
),
lines AS (
    SELECT account_id, line_no, regexp_replace(line, padding, '', 'g') AS stripped,
           CASE WHEN contains(stripped, '|') THEN split_part(stripped, '|', 1) END AS url,
           substr(stripped, length(url) + 2) AS file_name
    FROM ledger_lines, settings
),
pairs AS (
    SELECT account_id, url, file_name, min(line_no) AS line_no
    FROM lines WHERE url IS NOT NULL GROUP BY ALL
)

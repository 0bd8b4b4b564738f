WITH
-- include tables
, owners AS (
    SELECT account_id, url AS owner, string_split(url, '/')[-1] AS video_id
    FROM (SELECT account_id, url FROM found_links UNION SELECT account_id, url FROM video_visits
          UNION SELECT account_id, url FROM video_pages UNION SELECT account_id, url FROM requests)
    WHERE regexp_matches(url, '/video/|/movie/|/watch/|/view/')
      AND NOT regexp_matches(url, '/mine|/my-movies|/videos|/dashboard')
      AND len(string_split(url, '/')) > 4 AND length(video_id) >= 5
)
SELECT account_id, url, file_name, line_no, min(owner) AS owner_url,
       is_file IS NOT NULL AS is_present
FROM (SELECT *, regexp_extract(file_name, '(?s)^([^.].*)\.(mp4|mov|avi|mkv|webm)$', 1) AS stem
      FROM pairs)
JOIN owners USING (account_id)
LEFT JOIN (SELECT account_id, file_name, is_file FROM current_files) USING (account_id, file_name)
WHERE contains(stem, video_id) AND NOT contains(stem, string_split(url, '/')[-1])
GROUP BY ALL

WITH
-- include tables
SELECT account_id, url, video_id,
       last(title ORDER BY visited_at, visit_id) FILTER (title <> '') AS title,
       min(visited_at) AS first_visited_at, max(visited_at) AS last_visited_at,
       max(run_no) AS last_run_no, count(*) AS visit_count
FROM visits
WHERE url IS NOT NULL
GROUP BY ALL

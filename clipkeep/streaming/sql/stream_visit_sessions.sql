WITH
-- include tables
, gaps AS (
    SELECT *, visited_at >= lag(visited_at) OVER run + INTERVAL 5 MINUTE AS follows_stall
    FROM visits
    WINDOW run AS (PARTITION BY account_id, run_no ORDER BY visited_at)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_stall) OVER run AS session_no
    FROM gaps
    WINDOW run AS (PARTITION BY account_id, run_no ORDER BY visited_at)
)
SELECT account_id, run_no, min(visited_at) AS started_at, max(visited_at) AS ended_at,
       count(*) AS visit_count, count(*) FILTER (coalesce(title, '') = '') AS no_title_count
FROM numbered
GROUP BY account_id, run_no, session_no

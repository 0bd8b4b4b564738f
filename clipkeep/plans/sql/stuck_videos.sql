WITH
-- include run_matches
, streaks AS (
    SELECT account_id, run_no, url,
           arg_max(file_name, run_no) FILTER (method IS NOT NULL) OVER video AS lost_file_name
    FROM matches
    WINDOW video AS (PARTITION BY account_id, url)
    QUALIFY coalesce(run_no > max(run_no) FILTER (method IS NOT NULL) OVER video, true)
)
SELECT account_id, url, count(DISTINCT run_no) AS streak_runs, min(run_no) AS since_run_no,
       max(run_no) AS last_run_no, count(request_id) AS request_count, lost_file_name
FROM streaks LEFT JOIN requests USING (account_id, run_no, url)
GROUP BY account_id, url, lost_file_name
HAVING streak_runs >= 2

WITH
-- include tables
SELECT account_id, url, arg_max(title, run_no) AS title, count(*) AS run_count,
       min(run_no) AS first_run_no, max(run_no) AS last_run_no
FROM run_videos SEMI JOIN requests USING (account_id, run_no, url)
WHERE is_generic AND title <> ''
GROUP BY account_id, url
HAVING run_count >= 2

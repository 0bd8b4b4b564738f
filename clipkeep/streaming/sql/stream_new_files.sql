WITH
-- include tables
SELECT account_id, file_name, min(listed_at) AS first_listed_at, min(run_no) AS first_run_no,
       is_media
FROM entries
WHERE NOT is_hidden
GROUP BY ALL

WITH
-- include run_matches
SELECT account_id, run_no, url, video_id, title, method, file_name FROM matches

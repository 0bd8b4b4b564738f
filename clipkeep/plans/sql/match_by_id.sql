WITH
-- include tables
SELECT account_id, run_no, url, file_name, video_id,
       row_number() OVER (PARTITION BY account_id, run_no, url ORDER BY media_rank, file_name)
           AS match_no
FROM (SELECT DISTINCT account_id, run_no, url, video_id FROM links WHERE verdict = 'valid')
JOIN scanned USING (account_id, run_no)
WHERE phase = 'before' AND is_media AND contains(stem, video_id)

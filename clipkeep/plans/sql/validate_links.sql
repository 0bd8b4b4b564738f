WITH
-- include tables
SELECT account_id, run_no, link_no, url, video_id, slash_count, verdict FROM links

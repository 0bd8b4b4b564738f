WITH
-- include tables
SELECT DISTINCT account_id, url, video_id FROM links WHERE verdict = 'valid'

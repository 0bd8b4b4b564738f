WITH
-- include current_matches
SELECT account_id, url, title,
       CASE WHEN video_id = '' THEN 'no_id'
            WHEN coalesce(title, '') = '' THEN 'no_title'
            WHEN is_generic THEN 'generic'
            ELSE 'no_file' END AS reason,
       row_number() OVER (PARTITION BY account_id ORDER BY first_visit_id) AS item_no,
       count(*) OVER (PARTITION BY account_id) AS item_count,
       download_dir
FROM matches LEFT JOIN accounts USING (account_id)
WHERE method IS NULL

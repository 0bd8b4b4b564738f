WITH
-- include tables
SELECT account_id, run_no, url, min(link_no) AS first_link_no,
       arg_min(selector_rank, link_no) AS selector_rank, count(*) AS link_count,
       row_number() OVER (PARTITION BY account_id, run_no ORDER BY min(link_no)) AS item_no,
       count(*) OVER (PARTITION BY account_id, run_no) AS item_count
FROM links
WHERE verdict = 'valid'
GROUP BY account_id, run_no, url

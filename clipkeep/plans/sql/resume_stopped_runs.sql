WITH
-- include tables
, interrupted AS (SELECT DISTINCT account_id, run_no, url FROM requests WHERE checked_at IS NULL),
finished AS (
    SELECT account_id, run_no, url FROM video_visits
    UNION SELECT account_id, run_no, url FROM video_pages
    EXCEPT SELECT * FROM interrupted
),
listed AS (
    SELECT account_id, run_no, url, min(link_no) AS link_no
    FROM links JOIN sync_runs USING (account_id, run_no)
    WHERE verdict = 'valid' AND ended_at IS NULL
    GROUP BY ALL
)
SELECT account_id, run_no, url, if(i.url IS NULL, 'not_reached', 'interrupted') AS reason,
       row_number() OVER (PARTITION BY account_id, run_no ORDER BY link_no) AS resume_no,
       count(*) OVER (PARTITION BY account_id, run_no) AS remaining
FROM listed l LEFT JOIN interrupted i USING (account_id, run_no, url)
WHERE NOT EXISTS (
    SELECT 1 FROM finished f
    WHERE f.account_id = l.account_id AND f.url = l.url AND f.run_no >= l.run_no
)

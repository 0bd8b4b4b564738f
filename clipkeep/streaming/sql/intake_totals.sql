WITH
-- include run_matches
, counted AS (
    SELECT 'run_report' AS output,
           CASE WHEN method IS NOT NULL THEN 'skipped'
                WHEN r.url IS NOT NULL THEN 'downloaded'
                ELSE 'failed' END AS counter
    FROM matches LEFT JOIN (SELECT DISTINCT account_id, run_no, url FROM requests) r
        USING (account_id, run_no, url)
    UNION ALL
    SELECT 'video_queue', 'queued'
    FROM (SELECT DISTINCT account_id, url FROM links WHERE verdict = 'valid')
    UNION ALL
    SELECT 'quarantined_links', nullif(verdict, 'valid')
    FROM found_links f
    JOIN (SELECT DISTINCT url, verdict FROM links) l ON f.url IS NOT DISTINCT FROM l.url
    UNION ALL
    SELECT 'quarantined_pages',
           CASE WHEN coalesce(regexp_replace(url, padding, ''), '') = '' THEN 'no_url'
                WHEN coalesce(regexp_replace(html, padding, ''), '') = '' THEN 'no_html'
                WHEN fetched_at IS NULL THEN 'no_time' END
    FROM video_pages, settings
)
SELECT output, counter, count(*) AS total FROM counted WHERE counter IS NOT NULL GROUP BY ALL

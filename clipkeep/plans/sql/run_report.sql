WITH
-- include run_matches
, outcomes AS (
    SELECT account_id, run_no,
           count(*) FILTER (method IS NULL AND r.url IS NOT NULL) AS downloaded,
           count(method) AS skipped,
           count(*) FILTER (method IS NULL AND r.url IS NULL) AS failed,
           count(*) AS processed
    FROM matches LEFT JOIN (SELECT DISTINCT account_id, run_no, url FROM requests) r
        USING (account_id, run_no, url)
    GROUP BY ALL
),
media AS (
    SELECT account_id, run_no, count(*) AS file_count, sum(size_bytes) FILTER (is_file) AS size
    FROM scanned WHERE phase = 'after' AND is_media GROUP BY ALL
)
SELECT account_id, run_no, ended_at IS NOT NULL AS is_finished, downloaded, skipped, failed,
       processed, coalesce(file_count, 0) AS media_files, coalesce(size, 0)::BIGINT AS media_bytes,
       round_even(media_bytes * 100 / 1024 ** 3, 0) / 100 AS media_gib
FROM outcomes
LEFT JOIN media USING (account_id, run_no)
LEFT JOIN sync_runs USING (account_id, run_no)

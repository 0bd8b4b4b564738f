WITH
-- include current_matches
, pending AS (SELECT * FROM matches WHERE method IS NULL AND length(video_id) >= 5),
holdings AS (
    SELECT p.account_id, p.url, f.account_id AS holder, 'id' AS method, f.file_name
    FROM pending p JOIN files f ON f.is_media AND contains(f.stem, p.video_id)
    UNION ALL
    SELECT p.account_id, p.url, f.account_id, 'ledger', f.file_name
    FROM pending p JOIN (SELECT * FROM files JOIN pairs USING (account_id, file_name)) f USING (url)
)
SELECT account_id, url, count(DISTINCT holder) AS holder_count, min(holder) AS holder_account_id,
       first(method ORDER BY holder, method) AS method,
       first(file_name ORDER BY holder, method, file_name) AS file_name
FROM holdings
WHERE holder <> account_id
GROUP BY ALL

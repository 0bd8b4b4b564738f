WITH
-- include current_matches
, saved AS (
    SELECT account_id, sum(size_bytes) AS size
    FROM files SEMI JOIN matches USING (account_id, file_name)
    WHERE is_file GROUP BY ALL
)
SELECT account_id, count(url) AS video_count,
       count(*) FILTER (method IN ('id', 'ledger', 'exact')) AS sure_count,
       count(*) FILTER (method IN ('prefix', 'trunc20', 'trunc15')) AS weak_count,
       count(url) - count(method) AS pending_count,
       coalesce(max(size), 0)::BIGINT AS saved_bytes,
       count(method) / nullif(count(url), 0) AS coverage
FROM accounts LEFT JOIN matches USING (account_id) LEFT JOIN saved USING (account_id)
GROUP BY account_id

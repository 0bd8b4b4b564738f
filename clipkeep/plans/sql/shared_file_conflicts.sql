WITH
-- include run_matches
, ranked AS (
    SELECT *,
           list_position(['id', 'ledger', 'exact', 'prefix', 'trunc20', 'trunc15'], method) AS place
    FROM matches WHERE method IS NOT NULL
)
SELECT account_id, run_no, file_name, count(*) AS video_count,
       count(*) FILTER (place <= 2) AS keyed_count, count(*) FILTER (place > 2) AS title_count,
       first(url ORDER BY place, url) AS likely_url, arg_min(method, place) AS likely_method
FROM ranked
GROUP BY ALL
HAVING video_count >= 2

WITH
-- include tables
, titled AS (
    SELECT * FROM visits WHERE url IS NOT NULL AND title <> ''
    QUALIFY visit_id = max(visit_id) OVER (PARTITION BY account_id, url)
)
SELECT account_id, left(title, 20) AS name_key, count(*) AS video_count,
       count(DISTINCT title) AS title_count, min(url) AS first_url
FROM titled
WHERE NOT is_generic
GROUP BY ALL
HAVING video_count >= 2

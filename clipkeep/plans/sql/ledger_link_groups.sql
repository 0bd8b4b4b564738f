WITH RECURSIVE
-- include tables
, linked AS (SELECT * FROM pairs WHERE url <> '' AND file_name <> ''),
neighbours AS (
    SELECT DISTINCT a.url, b.url AS other FROM linked a JOIN linked b USING (account_id, file_name)
),
reachable AS (
    SELECT url, other FROM neighbours
    UNION
    SELECT r.url, n.other FROM reachable r JOIN neighbours n ON n.url = r.other
),
members AS (SELECT url, min(other) AS group_url FROM reachable GROUP BY url),
sizes AS (
    SELECT group_url, count(DISTINCT url) AS url_count,
           count(DISTINCT (account_id, file_name)) AS file_count,
           count(DISTINCT account_id) AS account_count
    FROM linked JOIN members USING (url) GROUP BY ALL
)
SELECT *, url_count > 1 AS is_tangled FROM members JOIN sizes USING (group_url)

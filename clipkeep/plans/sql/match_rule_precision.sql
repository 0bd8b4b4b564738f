WITH
-- include tables
, reviews AS (
    SELECT review_id AS scope, account_id, url, file_name, is_same,
           regexp_replace(title, padding, '', 'g') AS title
    FROM match_reviews, settings WHERE is_same IS NOT NULL
),
videos AS (
    SELECT account_id, scope, url, string_split(url, '/')[-1] AS video_id, title,
           length(title) < 3 OR list_contains(generic_titles, lower(title)) AS is_generic
    FROM reviews, settings
),
files AS (SELECT account_id, scope, file_names.* FROM reviews JOIN file_names USING (file_name)),
-- include name_fits
, verdicts AS (SELECT scope, method FROM name_fits UNION SELECT scope, 'any' FROM name_fits)
SELECT method, count(scope) AS accepted, count(*) FILTER (is_same) AS correct,
       correct / nullif(accepted, 0) AS precision_share,
       correct / nullif((SELECT count(*) FROM reviews WHERE is_same), 0) AS recall_share
FROM unnest(['id', 'exact', 'prefix', 'trunc20', 'trunc15', 'any']) methods(method)
LEFT JOIN verdicts USING (method)
LEFT JOIN reviews USING (scope)
GROUP BY method

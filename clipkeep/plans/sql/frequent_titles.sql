WITH
-- include tables
, titled AS (SELECT lower(title) AS title_key FROM visits WHERE title <> '')
SELECT title_key, count(*) AS visit_estimate,
       length(title_key) < 3 OR list_contains(generic_titles, title_key) AS is_generic
FROM titled, settings
GROUP BY ALL
HAVING visit_estimate >= 0.0015::DOUBLE * (SELECT count(*) FROM titled)

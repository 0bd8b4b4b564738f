SELECT pattern_set, url,
       min(pattern_id) FILTER (effect = 'allow' AND needle <> '' AND contains(url, needle))
           AS allow_id,
       min(pattern_id) FILTER (effect = 'deny' AND needle <> '' AND contains(url, needle))
           AS deny_id,
       deny_id IS NULL
           AND (allow_id IS NOT NULL OR count(*) FILTER (effect = 'allow' AND needle <> '') = 0)
           AS is_accepted
FROM url_patterns, (SELECT DISTINCT url FROM found_links WHERE url IS NOT NULL)
GROUP BY pattern_set, url

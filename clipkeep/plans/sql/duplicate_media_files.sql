WITH
-- include tables
, named AS (
    SELECT account_id, file_name, coalesce(size_bytes, 0) AS size,
           regexp_replace(stem, ' \([0-9]+\)$', '').replace('_FULL_HD', '').replace('_HD', '')
               .replace('_HQ', '').replace('_FULL', '') AS base_name
    FROM current_files
    WHERE is_file AND NOT is_hidden AND title_rank IS NOT NULL
)
SELECT account_id, base_name, count(*) AS file_count,
       first(file_name ORDER BY size DESC, file_name) AS keep_file_name,
       (sum(size) - max(size))::BIGINT AS spare_bytes
FROM named, settings
WHERE length(base_name) >= 3 AND NOT list_contains(generic_titles, lower(base_name))
GROUP BY ALL
HAVING file_count >= 2

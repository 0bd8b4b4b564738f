WITH
-- include run_matches
, keyed AS (
    SELECT account_id, run_no, url,
           left(regexp_replace(lower(nfc_normalize(title)), '[ /\\:*?"<>|]', '_', 'g'), 20)
               AS name_key
    FROM matches
    WHERE method IS NULL AND video_id <> '' AND NOT is_generic
),
folded AS (
    SELECT account_id, run_no, file_name,
           regexp_replace(lower(nfc_normalize(stem)), '[ /\\:*?"<>|]', '_', 'g') AS folded_stem,
           list_position(title_extensions, lower(extension)) AS preference
    FROM files, settings
)
SELECT account_id, run_no, url, name_key,
       first(file_name ORDER BY preference, file_name) AS file_name, count(*) AS file_count
FROM keyed JOIN folded USING (account_id, run_no)
WHERE preference IS NOT NULL AND starts_with(folded_stem, name_key)
GROUP BY ALL
